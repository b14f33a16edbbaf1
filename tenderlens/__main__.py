import sys

from tenderlens.cli import main

sys.exit(main())

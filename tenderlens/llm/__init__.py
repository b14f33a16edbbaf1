"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its README describes each operator.
"""

from tenderlens.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

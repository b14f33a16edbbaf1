-- The category of each procedure code.
SELECT * FROM (VALUES
    ('OPE', 'open'),
    ('RES', 'restricted'), ('NIC', 'restricted'), ('NIP', 'restricted'),
    ('NOC', 'direct'), ('NOP', 'direct'), ('AWP', 'direct'),
    ('COD', 'negotiated'), ('INP', 'negotiated')
) labels(code, openness)

-- The names of each product division in marts and in profiles.
SELECT * FROM (VALUES
    ('32', 'Electronics', 'Radio & TV equipment'),
    ('33', 'Medical Equipment', 'Medical equipment'),
    ('34', 'Transport Equipment', 'Transport equipment'),
    ('44', 'Construction Materials', 'Construction structures'),
    ('45', 'Construction', 'Construction works'),
    ('48', 'Software', 'Software packages'),
    ('50', 'Repair & Maintenance', 'Repair & maintenance'),
    ('55', 'Hospitality Services', 'Hotel & restaurant services'),
    ('60', 'Transport Services', 'Transport services'),
    ('64', 'Postal Services', 'Postal services'),
    ('71', 'Architectural Services', 'Architectural services'),
    ('72', 'IT Services', 'IT services'),
    ('79', 'Business Services', 'Business services'),
    ('85', 'Health Services', 'Health services'),
    ('90', 'Waste Services', 'Sewage & waste services')
) labels(division, mart_name, display_name)

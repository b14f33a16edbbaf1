-- uses: procedure_mix
SELECT year, coalesce(COLUMNS('pct_'), 0)
FROM (SELECT year, top_type, pct FROM procedure_mix)
PIVOT (max(pct) FOR top_type IN (
    'AWP' AS pct_awp, 'COD' AS pct_cod, 'INP' AS pct_inp, 'NIC' AS pct_nic, 'NIP' AS pct_nip,
    'NOC' AS pct_noc, 'NOP' AS pct_nop, 'OPE' AS pct_ope, 'RES' AS pct_res))

-- Config rows of source erp_core.
SELECT * FROM control_config WHERE source_name = 'erp_core'

WITH delta AS (
    SELECT *, '2026-06-30-02-03-17' AS row_extract_dttm, '2026-06-30-02-00-05' AS batch_exec_date
    FROM src_ledger WHERE ModifiedDate >= TIMESTAMP '2026-06-29 02:28:47'
)
SELECT * FROM tgt_ledger t
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.CompanyCode = t.CompanyCode AND d.DocNo = t.DocNo)
UNION ALL BY NAME SELECT * FROM delta

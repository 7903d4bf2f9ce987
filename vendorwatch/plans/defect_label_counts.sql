-- after: ingest_base
SELECT defect_code, count(*) AS reports, count(DISTINCT ncmr_number) AS numbers FROM clean GROUP BY defect_code

-- uses: canonical
WITH accepted AS (
  SELECT file_id FROM (
    SELECT file_id, header = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud' AS ok,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS rn
    FROM feed_file) WHERE ok AND rn = 1
), per_file AS (
  SELECT a.file_id, (SELECT max(c.step) FROM canonical c WHERE c.file_id < a.file_id) AS max_step_before
  FROM accepted a
)
SELECT p.file_id,
       CAST((SELECT count(*) FROM canonical c WHERE c.file_id = p.file_id) AS BIGINT) AS rows,
       p.max_step_before,
       CAST((SELECT count(*) FROM canonical c WHERE c.file_id = p.file_id AND c.step < p.max_step_before) AS BIGINT) AS late_rows
FROM per_file p

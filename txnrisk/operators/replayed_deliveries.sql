-- File names delivered more than once; same_rows compares row multisets without row_no and file_id.
WITH names AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries, arg_min(file_id, (received_at, file_id)) AS first_file_id,
         list_sort(list(file_id)) AS ids
  FROM feed_file GROUP BY file_name HAVING count(*) > 1
), per_delivery AS (
  SELECT f.file_name, r.file_id, r.step, r.type, r.amount, r.nameOrig, r.oldbalanceOrg, r.newbalanceOrig, r.nameDest,
         r.oldbalanceDest, r.newbalanceDest, r.isFraud, r.isFlaggedFraud, count(*) AS c
  FROM txn_raw r JOIN feed_file f USING (file_id) JOIN names n USING (file_name)
  GROUP BY ALL
), per_values AS (
  SELECT file_name, count(*) AS k, min(c) AS lo, max(c) AS hi
  FROM per_delivery GROUP BY file_name, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
)
SELECT n.file_name, n.deliveries, n.first_file_id, list_filter(n.ids, lambda x: x <> n.first_file_id) AS repeat_file_ids,
       NOT EXISTS (SELECT 1 FROM per_values p WHERE p.file_name = n.file_name AND (p.k <> n.deliveries OR p.lo <> p.hi)) AS same_rows
FROM names n

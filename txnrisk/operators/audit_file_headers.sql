-- One verdict per delivered file.
SELECT file_id, file_name,
       coalesce(header = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud', false) AS header_ok,
       row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1 AS first_delivery,
       coalesce(header = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud', false)
         AND row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1 AS accepted
FROM feed_file

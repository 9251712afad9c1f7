CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND timestamp >= '0001'
     THEN try_cast(timestamp AS TIMESTAMP) END

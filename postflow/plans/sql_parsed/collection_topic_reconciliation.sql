WITH t AS (SELECT id, count(*) AS n_messages FROM parsed_messages WHERE topic = 'reddit' AND id IS NOT NULL GROUP BY id),
d AS (SELECT id, count(*) AS n_documents FROM stored_posts WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(t.id, d.id) AS id, coalesce(n_messages, 0) AS n_messages, coalesce(n_documents, 0) AS n_documents,
       CASE WHEN coalesce(n_documents, 0) = 0 THEN 'missing'
            WHEN coalesce(n_messages, 0) = 0 THEN 'extra'
            WHEN n_documents = n_messages THEN 'ok'
            WHEN n_documents > n_messages THEN 'over' ELSE 'under' END AS status
FROM t FULL OUTER JOIN d ON t.id = d.id

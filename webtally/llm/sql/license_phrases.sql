WITH phrases (label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
),
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
),
starts AS (
    SELECT doc_id, words, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded
),
places AS (
    SELECT doc_id, label, start
    FROM starts JOIN phrases ON word = phrase[1]
    WHERE words[start + 1 : start + len(phrase)] = phrase
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(start) AS n_base,
       min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id

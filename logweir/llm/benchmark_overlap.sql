WITH docs AS MATERIALIZED (SELECT doc_id, {{normalised_words}} AS words FROM documents),
items AS (SELECT item_id, {{normalised_words}} AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[n : n + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS n FROM items)
    WHERE len(words) > 0),
phrases AS (
    SELECT doc_id, unnest(list_transform(
               generate_series(1, len(words) - size + 1),
               lambda n: {'n': n, 'phrase': array_to_string(words[n : n + size - 1], ' ')}),
               recursive := true)
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS words_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(n, n + size)) AS word_no
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)

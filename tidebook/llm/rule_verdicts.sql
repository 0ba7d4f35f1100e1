WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM words
    QUALIFY place + 5 <= n_words
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) steps(step)
    GROUP BY doc_id
), stop_words AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT unnest([listed, upper(listed), upper(listed[1]) || listed[2:]]) AS word
    FROM unnest(regexp_extract_all('
        the of and to a in is that it for was on with as be by are this at have
        der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
        de la le et les en un du une que est pour par avec qui dans pas sur au
        el y los se las del por con no una para su es al lo', '\S+')) list(listed)
), stopped AS (
    SELECT doc_id, count(*) AS n_stop_words FROM words SEMI JOIN stop_words USING (word) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦▪●][\s\v]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeated USING (doc_id) LEFT JOIN stopped USING (doc_id)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND n_symbols <= 0.1 * word_chars
           AND n_letterless_words <= 0.3 * n_words AND n_stop_words BETWEEN 0.02 * n_words AND 0.8 * n_words
           AND n_dup_lines <= 0.5 * n_lines AND n_bullet_lines <= 0.9 * n_lines
           AND n_ellipsis_lines <= 0.3 * n_lines AS kept
FROM counts

WITH parts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, word, lead(word) OVER in_order AS second,
           lead(word, 2) OVER in_order AS third
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE third IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1), range(3) AS s(step)
    GROUP BY row_no
), stop_words AS (
    SELECT DISTINCT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'a an and are as at be but by for from has have he if in is it not of on or she that '
        || 'the they this to was we were what which with you '
        || 'au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui '
        || 'sur un une '
        || 'als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie '
        || 'und von zu '
        || 'al con de del el en es la las lo los no para por que se su un una y', ' ')) AS s(word)
), stopped AS (
    SELECT row_no, count(*) AS n_stop_words FROM windows JOIN stop_words USING (word) GROUP BY ALL
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words,
           lines, length(array_to_string(lines, '')) AS line_chars,
           line_chars - length(array_to_string(list_distinct(lines), '')) AS dup_line_chars
    FROM parts LEFT JOIN repeated USING (row_no) LEFT JOIN stopped USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(100 * n_stop_words < 3 * n_words, 'stop_words', NULL),
        if(10 * dup_line_chars > 4 * line_chars, 'repeated_lines', NULL),
        if(10 * len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')])
           > 9 * len(lines), 'bullet_lines', NULL),
        if(10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
           > 3 * len(lines), 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged

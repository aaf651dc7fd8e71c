"""Common table expressions (CTEs) shared by the SQL statements of several queries."""

from __future__ import annotations

from labelmill.functions.text import NULL_MARKERS

MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")"

# Defines texts(split_name, text).
ALL_TEXTS_SQL = """
texts AS (
    SELECT 'train' AS split_name, coalesce(text, 'nan') AS text FROM train_texts
    UNION ALL SELECT 'dev', coalesce(text, 'nan') FROM dev_texts
    UNION ALL SELECT 'test', coalesce(text, 'nan') FROM test_texts
)"""

TEST_TEXTS_SQL = (
    "texts AS (SELECT * REPLACE (coalesce(text, 'nan') AS text) FROM test_texts)"
)

DEV_TEXTS_SQL = """
texts AS (
    SELECT row_id, coalesce(text, 'nan') AS text, coalesce(label, 'nan') AS label FROM dev_texts
)"""

# Reads texts(text) and defines markers(start_id, end_id, pad_id, unknown_id) and
# text_ids(text_no, text, ids). Uses Viterbi segmentation: best[i + 1] is the last piece of the best
# segmentation of a word's first i characters, and stops holds the backtracked piece end offsets.
SUBWORD_IDS_SQL = r"""
markers AS (
    SELECT max(piece_id) FILTER (kind = 'start') AS start_id,
           max(piece_id) FILTER (kind = 'end') AS end_id,
           max(piece_id) FILTER (kind = 'pad') AS pad_id,
           max(piece_id) FILTER (kind = 'unknown') AS unknown_id,
           max(length(piece)) AS longest_piece
    FROM tokenizer_pieces
),
split_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, text, regexp_extract_all(text, '[^ \t\r\n]+') AS words
    FROM (SELECT DISTINCT text FROM texts)
),
text_words AS (
    SELECT text_no, '▁' || unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split_texts
),
word_stops AS (
    SELECT word, unnest(range(1, length(word) + 1)) AS stop
    FROM (SELECT DISTINCT word FROM text_words)
),
piece_options AS (
    SELECT word, stop, coalesce(
        list({score: score, size: size, id: piece_id}) FILTER (piece_id IS NOT NULL),
        [{score: 0::DOUBLE, size: 1::BIGINT, id: any_value(unknown_id)}]
    ) AS options
    FROM (
        SELECT word, stop, unknown_id, unnest(range(1, least(stop, longest_piece) + 1)) AS size
        FROM word_stops, markers
    )
    LEFT JOIN (FROM tokenizer_pieces WHERE kind = 'normal')
        ON piece = substr(word, stop - size + 1, size)
    GROUP BY word, stop
),
best_cuts AS MATERIALIZED (
    SELECT word, list_reduce(
        list(options ORDER BY stop),
        lambda done, here: list_append(done, list_max(list_transform(
            here, lambda o: {score: done[-o.size].score + o.score, size: o.size, id: o.id}
        ))),
        [{score: 0::DOUBLE, size: 0::BIGINT, id: NULL::BIGINT}]
    ) AS best
    FROM piece_options GROUP BY word
),
word_ids AS (
    SELECT word, list_filter(ids, lambda id, i: id <> unknown_id OR ids[i - 1] <> id) AS ids
    FROM markers, (
        SELECT word, list_transform(stops, lambda stop: best[stop + 1].id) AS ids
        FROM (
            SELECT word, best, list_reduce(
                list_transform(range(length(word) - 1, 0, -1), lambda stop: [stop]),
                lambda later, stop:
                    if(later[1] - best[later[1] + 1].size = stop[1], stop || later, later),
                [length(word)]
            ) AS stops
            FROM best_cuts
        )
    )
),
text_ids AS MATERIALIZED (
    SELECT text_no, text, len(words) AS word_count, coalesce(ids, []) AS ids
    FROM split_texts LEFT JOIN (
        SELECT text_no, flatten(list(ids ORDER BY place)) AS ids
        FROM text_words JOIN word_ids USING (word) GROUP BY text_no
    ) USING (text_no)
)"""

# Defines models: saved_models with class_names.
MODELS_SQL = """
models AS (
    SELECT *, list_transform(range(len(head_bias)), lambda k: coalesce(
        try_cast(config_json AS JSON) ->> ('$.id2label."' || k || '"'), k::VARCHAR
    )) AS class_names
    FROM saved_models
)"""

# Defines logged(run_id, epoch, row_id, label_index, logits), deduplicated on run, epoch and row.
DEDUPLICATED_LOG_SQL = """
logged AS (
    SELECT DISTINCT ON (run_id, epoch, row_id)
        run_id, epoch, row_id, label_index, logits::DOUBLE[] AS logits
    FROM eval_logits
)"""

# Defines checked_files (csv_files with status and record_count) and file_records.
CSV_RECORDS_SQL = rf"""
decoded_files AS (
    SELECT *, regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS body FROM csv_files
),
file_fields AS (
    SELECT file_id, place, raw,
           count(*) FILTER (ending <> ',') OVER earlier AS line,
           if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS value
    FROM (
        SELECT file_id, unnest(found, recursive := true), generate_subscripts(found, 1) AS place
        FROM (
            SELECT file_id, regexp_extract_all(
                body || e'\r\n', '("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)', ['raw', 'ending']
            ) AS found
            FROM decoded_files
        )
    )
    WINDOW earlier AS (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
file_lines AS (
    SELECT file_id, list(value ORDER BY place) AS fields,
           bool_or(raw LIKE '"%' AND NOT regexp_full_match(raw, '"(?:[^"]|"")*"')) AS is_broken,
           row_number() OVER (PARTITION BY file_id ORDER BY line) - 2 AS record_no
    FROM file_fields GROUP BY file_id, line HAVING count(*) > 1 OR max(raw) <> ''
),
checked_files AS (
    SELECT file_id, file_path, split_name, modified_at, header,
           CASE WHEN body IS NULL THEN 'bad_encoding'
                WHEN header IS NULL THEN 'empty'
                WHEN is_broken OR widest > len(header) THEN 'malformed'
                WHEN NOT list_contains(header, 'text') THEN 'missing_text'
                WHEN split_name = 'test' AND NOT list_contains(header, 'id') THEN 'missing_id'
                WHEN split_name <> 'test' AND NOT list_contains(header, 'label')
                    THEN 'missing_label'
                ELSE 'ok' END AS status,
           if(status = 'ok', line_count - 1, NULL) AS record_count
    FROM decoded_files LEFT JOIN (
        SELECT file_id, arg_min(fields, record_no) AS header, max(len(fields)) AS widest,
               bool_or(is_broken) AS is_broken, count(*) AS line_count
        FROM file_lines GROUP BY file_id
    ) USING (file_id)
),
file_records AS (
    SELECT file_id, file_path, split_name, record_no,
           kept[list_position(header, 'id')] AS id,
           kept[list_position(header, 'text')] AS text,
           kept[list_position(header, 'label')] AS label
    FROM checked_files JOIN (
        SELECT *, list_transform(fields, lambda f: if(f IN {MISSING_MARKERS_SQL}, NULL, f)) AS kept
        FROM file_lines
    ) USING (file_id)
    WHERE status = 'ok' AND record_no >= 0
)"""


def input_ids_sql(*max_lengths: int) -> str:
    """Build the CTE inputs(text_no, text, max_length, input_ids, pad_id) from texts(text)."""
    return f"""{SUBWORD_IDS_SQL},
inputs AS (
    SELECT text_no, text, max_length, pad_id,
           [start_id] || ids[:max_length - 2] || [end_id] AS input_ids
    FROM text_ids, markers, (SELECT unnest({list(max_lengths)}) AS max_length)
)"""


def text_vectors_sql(*max_lengths: int) -> str:
    """Build the CTE text_vectors(text, max_length, features) from texts(text)."""
    return f"""{input_ids_sql(*max_lengths)},
text_vectors AS MATERIALIZED (
    SELECT text, max_length, features
    FROM text_ids JOIN (
        SELECT text_no, max_length, list(mean ORDER BY j) AS features
        FROM (
            SELECT text_no, max_length, j, avg(x) AS mean
            FROM (SELECT text_no, max_length, unnest(input_ids) AS piece_id FROM inputs)
            JOIN (
                SELECT piece_id, unnest(embedding)::DOUBLE AS x,
                       generate_subscripts(embedding, 1) AS j
                FROM encoder_vectors
            ) USING (piece_id)
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (text_no)
)"""


def scores_sql(model_condition: str, max_lengths: tuple[int, ...] = (512,)) -> str:
    """Build the CTE scores(logits, class_index, predicted) per model and text from texts(text)."""
    return f"""{text_vectors_sql(*max_lengths)}, {MODELS_SQL},
narrowed AS MATERIALIZED (
    SELECT model_name, text, max_length, features, len(features) AS d,
           list_transform(range(adapter_rank), lambda r: list_dot_product(
               adapter_a[r * len(features) + 1:(r + 1) * len(features)]::DOUBLE[], features
           )) AS narrow
    FROM text_vectors, models WHERE {model_condition}
),
adapted AS MATERIALIZED (
    SELECT model_name, text, max_length, d, list_transform(features, lambda h, j:
        h + adapter_alpha / adapter_rank * list_dot_product(
            adapter_b[(j - 1) * adapter_rank + 1:j * adapter_rank]::DOUBLE[], narrow
        )
    ) AS features
    FROM narrowed JOIN models USING (model_name)
),
scores AS MATERIALIZED (
    SELECT *, list_position(logits, list_max(logits)) - 1 AS class_index,
           class_names[class_index + 1] AS predicted
    FROM (
        SELECT model_name, class_names, text, max_length, list_transform(head_bias, lambda b, k:
            b::DOUBLE + list_dot_product(head_weight[(k - 1) * d + 1:k * d]::DOUBLE[], features)
        ) AS logits
        FROM adapted JOIN models USING (model_name)
    )
)"""


def row_outcomes_sql(source: str) -> str:
    """Build the CTE graded from ``source``(label_index, logits).

    It holds the valid rows with their prediction, correctness, confidence and loss.
    """
    return f"""
graded AS MATERIALIZED (
    SELECT *, list_position(logits, top) - 1 AS predicted_index,
           predicted_index = label_index AS is_right,
           1 / list_sum(list_transform(logits, lambda x: exp(x - top))) AS confidence,
           (top - logits[label_index + 1]) - ln(confidence) AS loss
    FROM (
        SELECT *, list_max(logits) AS top FROM {source}
        WHERE label_index BETWEEN 0 AND len(logits) - 1
          AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
    )
)"""


def metrics_sql(group_by: str, source: str = "graded") -> str:
    """Build the CTEs class_counts and metrics from per-row outcomes, grouped by ``group_by``."""
    return f"""
class_counts AS (
    SELECT {group_by}, class, sum(n)::BIGINT AS n, sum(m)::BIGINT AS m, sum(tp)::BIGINT AS tp,
           sum(loss) AS loss
    FROM (
        SELECT {group_by}, label_index AS class, 1 AS n, 0 AS m,
               (label_index = predicted_index)::INT AS tp, loss
        FROM {source}
        UNION ALL SELECT {group_by}, predicted_index, 0, 1, 0, NULL FROM {source}
    )
    GROUP BY ALL
),
metrics AS (
    SELECT {group_by}, sum(n)::BIGINT AS row_count, sum(tp)::BIGINT AS correct_rows,
           sum(loss) / sum(n) AS eval_loss, sum(tp) / sum(n) AS accuracy,
           sum(n * 2 * tp / (n + m)) / sum(n) AS f1_weighted
    FROM class_counts GROUP BY ALL
)"""


def is_best_sql(run_column: str) -> str:
    """Build an expression that flags the row with the lowest eval_loss per ``run_column`` value."""
    return f"""(eval_loss IS NOT NULL AND row_number() OVER (
        PARTITION BY {run_column} ORDER BY round(eval_loss, 6) NULLS LAST, epoch
    ) = 1)"""


RELEASE_SCORES_SQL = scores_sql("model_name = 'release'")
LOG_OUTCOMES_SQL = f"{DEDUPLICATED_LOG_SQL}, {row_outcomes_sql('logged')}"

"""Predefined corpus queries, each a function of ``(spark, data_dir)`` over Parquet tables.

| Table | Columns |
|---|---|
| ``documents`` | ``doc_id``, ``text``, ``lang``, ``source`` |
| ``pages`` | ``page_id``, ``url``, ``html`` |
| ``benchmark`` | ``item_id``, ``text`` |
| ``labels`` | ``doc_id``, ``toxic`` |
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.llm import mixing
from fechadia.llm.decontamination import find_contamination
from fechadia.llm.encoding import tokenizer_path
from fechadia.llm.jaccard_join import cluster_near_duplicates
from fechadia.llm.licenses import detect_licenses, summarize_licenses
from fechadia.llm.quality import evaluate_quality
from fechadia.llm.text import WORD_PATTERN, word_count
from fechadia.llm.token_counts import article_sections, count_tokens_by_section
from fechadia.llm.token_store import read_token_store, write_token_store
from fechadia.llm.toxicity import fit_toxicity, score_toxicity
from fechadia.llm.warc import read_archive, resolve_revisits, write_archive
from fechadia.storage.workspace import new_workspace_path, materialize_as_parquet

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"

# Shared fragments of the DuckDB reference queries, which cover the results expressible in SQL.
_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ')
                   FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '{WORD_PATTERN}') AS w FROM documents)
    WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (s) WHERE a.doc_id <> b.doc_id
    GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token IDs and return each one's offset, length and checksum."""
    return store_and_verify_tokens(read_corpus_table(spark, data_dir, "documents"))


def store_and_verify_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store (to the workspace by default), then read it back and summarize it."""
    spark = documents.sparkSession
    path = path or new_workspace_path(spark, "tokens")
    write_token_store(
        documents, path, tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, then read back each page's record type and payload digest."""
    path = new_workspace_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize_as_parquet(
        read_archive(spark, path).withColumns(payload_cols).drop("payload"), "records"
    )
    resolved = resolve_revisits(records, list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS oldest,
           if(payload_bytes >= 100, nullif(oldest, page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize_as_parquet(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sampled_docs = mixing.sample_copy_counts(
        doc_sizes, training_rates(mixing.source_sizes(doc_sizes, F.col("size")))
    )
    sampled_words = (F.col("copies") * F.col("document.size")).alias("taken")
    metric_cols = "document.size", "source_size", "target", sampled_words
    return sampled_docs.select(
        "document.doc_id", *metric_cols, "document.source", "copies"
    )


DOCUMENT_AND_SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""


def training_rates(sources: DataFrame) -> DataFrame:
    """Compute source sampling rates: cyclic 5/2/1 weights, a 150% corpus budget and a 2x cap."""
    weighted_sources = mixing.with_cyclic_weights(sources, (5, 2, 1))
    return mixing.compute_sampling_rates(weighted_sources, budget_share=1.5, max_rate=2)


def tokens_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead and body."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens_by_section(
        documents, article_sections(), tokenizer_path(COUNTING_VOCABULARY)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents paired with the benchmark items they contain."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 5) AS k FROM texts WHERE doc_id IS NULL AND len(w) > 0
), shingles AS (
    SELECT DISTINCT doc_id, item_id,
           unnest([array_to_string(w[i:i + k - 1], ' ') FOR i IN range(1, len(w) - k + 2)]) AS s
    FROM texts JOIN widths ON doc_id IS NOT NULL OR k = least(len(w), 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM shingles WHERE doc_id IS NULL
)
SELECT d.doc_id, i.item_id, n AS n_shingles, count(*) AS n_found, count(*) / n AS containment
FROM shingles d JOIN items i USING (s) WHERE d.doc_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING 100 * count(*) >= 75 * n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for testing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and match positions for the three base phrases."""
    detections = detect_licenses(read_corpus_table(spark, data_dir, "documents"))
    return summarize_licenses(detections).select(
        "doc_id",
        "n_words",
        F.col("n_pinned").alias("n_base"),
        F.col("first_pinned").cast("long").alias("first_word"),
        F.col("last_pinned").cast("long").alias("last_word"),
        F.array_join("pinned_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


BASE_LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest([CASE
        WHEN w[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN w[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN w[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END FOR i IN range(1, len(w) + 1)]) AS found
    FROM texts
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT found, ',' ORDER BY found), '') AS base_labels
FROM (SELECT doc_id, len(w) AS n_words FROM texts)
LEFT JOIN (FROM places WHERE found IS NOT NULL) USING (doc_id) GROUP BY 1, 2
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    quality_results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "distance"
    )


BASE_QUALITY_RULES_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS w,
           [l FOR l IN string_split(coalesce(text, ''), chr(10))
              IF regexp_matches(l, '{WORD_PATTERN}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS place,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS s
    FROM texts
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, s) > 1)
)
SELECT doc_id, len(w) AS n_words, coalesce(len(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS n FROM repeated GROUP BY 1) USING (doc_id)
"""

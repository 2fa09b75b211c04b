"""Queries that run each corpus operator on a full table with its production settings.

Texts and token ids are returned as counts and digests, so that results are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillbook.llm import chat, mixing, warc
from tillbook.llm.bpe import codec
from tillbook.llm.dedup import lines, near
from tillbook.llm.quality import neighbours, rules
from tillbook.llm.search import top_k
from tillbook.llm.tokens import files
from tillbook.sources.files import escape_glob
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import parquet_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (3, 1, 2), "scale": 1.5, "max_repeats": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(parquet_path(data_dir, name)))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def warc_revisits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC files, deduplicating payloads of 1,000 bytes or more."""
    target = target or f"{create_scratch_folder(spark, 'warc')}/archives"
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(
        pages.select("page_id", "url", col("html").alias("payload")), target
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, target, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_REVISITS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, with up to two copies."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return codec.encode(
        documents, tokenizer_path, packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def knn_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a k-NN model, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored_df = neighbours.score_by_neighbours(
        documents, neighbours.fit_neighbours(documents, labels)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def token_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Round-trip all documents through compressed token files, with end-of-document id 2."""
    target = target or create_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    files.write_token_files(documents, target, tokenizer_path, end_id=2, by_word=True)
    checksum = crc32("token_ids").alias("ids_crc32")
    return files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = rules.fit_quality_trees(documents, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = rules.evaluate_quality(documents, model)
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


# SQL equivalent of quality_filter_results, without the columns that depend on the boosted trees.
BASE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return near.find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations with the standard template, then parse back the turns and loss mask."""
    return chat.audit_conversations(chat.format_conversations(turns))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth vector."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("text", 256).alias("kept_sha256")
    return lines.drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

"""From raw documents to token ids: filter, drop common lines and near copies, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and its output
is written to Parquet before the next stage reads it. Every stage except the last preserves its
input columns, regardless of their names. All stages process texts of any length without
truncation and return an empty table for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct

from tillbook.llm.bpe.codec import encode
from tillbook.llm.dedup.lines import drop_common_lines
from tillbook.llm.dedup.near import drop_near_duplicates
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality.rules import fit_quality_trees, keep_good_documents
from tillbook.llm.queries import (
    BYTE_TOKENIZER,
    MIX_CONFIG,
    read_table,
    get_tokenizer_path,
)
from tillbook.session import build_session
from tillbook.sources.files import FileSystem, escape_glob
from tillbook.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or decision trees, including null and empty texts.

    Only the text is evaluated, so duplicate rows and nulls in other columns get no special handling.
    """
    return keep_good_documents(
        docs, fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines shared by many documents and update ``n_chars``, keeping rows that become empty.

    Null text becomes an empty string, duplicate rows count as one document, and rows with a null id
    keep all their lines.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = drop_common_lines(docs.select("doc_id", "text", metadata))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, duplicate rows collapse to one, and all texts without words form one cluster.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target size.

    Null is treated as a separate source, null text has zero words, and duplicate rows are sampled
    together.
    """
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``(doc_id, source, n_tokens, token_ids, is_lossless)``.

    ``is_lossless`` is true if decoding the ids reproduces the text. Null text is treated as
    empty, and duplicate rows are each encoded.
    """
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    texts_df = docs.select("doc_id", "source", "text", digest)
    encoded_df = encode(texts_df, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True)
    is_lossless = (sha2("decoded", 256) == col("digest")).alias("is_lossless")
    return encoded_df.select("doc_id", "source", "n_tokens", "token_ids", is_lossless)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage writes to ``target/<stage name>``, or to the shared scratch directory if there is no
    target. ``resume`` skips the stages that a previous run on the same documents completed in
    ``target``. Partially written output raises an error and is neither read nor deleted.
    """
    if resume and not target:
        raise ValueError("Only a run with a target can be resumed")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = target and f"{target}/{name}"
        resume = resume and FileSystem(spark, path).exists(f"{path}/_SUCCESS")
        if resume:
            docs = spark.read.parquet(escape_glob(path))
        else:
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("target", help="new folder that receives one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages already in target"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.target, args.resume)

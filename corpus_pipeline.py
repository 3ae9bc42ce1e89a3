"""Build training token ids from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Each stage consumes the previous stage's output. All but the last return rows of ``documents``.

    spark-submit corpus_pipeline.py /data/tables /data/tokens
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fechadia.llm.decontamination import decontaminate
from fechadia.llm.files import require_new_directory
from fechadia.llm.jaccard_join import drop_near_duplicates
from fechadia.llm.mixing import mix_corpus, source_sizes
from fechadia.llm.quality import evaluate_quality
from fechadia.llm.queries import (
    read_corpus_table,
    store_and_verify_tokens,
    training_rates,
)
from fechadia.llm.text import keep_documents
from fechadia.session import get_session
from fechadia.storage.workspace import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Quality results are matched by id, so rows with a null id are also dropped.
    """
    passing_ids = evaluate_quality(docs).filter("kept").select("doc_id")
    return keep_documents(docs, materialize_as_parquet(passing_ids, "kept"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mix_corpus(docs, training_rates(source_sizes(docs)))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write the token store (to the workspace by default); return row locations and checksums."""
    return store_and_verify_tokens(docs, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, *, token_store: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    ``token_store`` is the output directory for the token ids. The run fails fast if it exists.
    """
    stages = dict(STAGES)
    if token_store:
        stages["token_ids"] = partial(
            write_token_ids, path=require_new_directory(spark, token_store)
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages.items():
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_store", help="a new folder for the token ids")
    args = parser.parse_args()
    result_df = run(get_session("corpus"), args.tables, token_store=args.token_store)
    doc_count, token_count = result_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents and {token_count} tokens are in {args.token_store}")


if __name__ == "__main__":
    main()

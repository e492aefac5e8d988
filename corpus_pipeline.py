"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one, and all but the last preserve the input schema.
Rows with a null id are dropped, and the rest are deduplicated by id.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from reelrank.llm import near_duplicates, packing, quality, repeated_spans
from reelrank.llm.frames import deduplicate_by_key
from reelrank.llm.queries import load_byte_pair_tokenizer, read_table, training_labels
from reelrank.session import build_session, get_work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and filter by quality score."""
    classifier = quality.fit(docs, training_labels(spark, sf_dir))
    return deduplicate_by_key(docs).filter(
        classifier.score(col("text")) >= quality.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, 0.8 similarity)."""
    retained_ids = (
        near_duplicates.near_duplicate_groups(docs).filter("kept").select("doc_id")
    )
    docs = deduplicate_by_key(docs).alias("docs")
    retained_ids = retained_ids.hint("merge").alias("kept")
    return docs.join(retained_ids, expr("docs.doc_id = kept.doc_id"), "semi")


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes that repeat earlier text, and drop documents left empty."""
    stripped_df = repeated_spans.strip_repeated_text(docs)
    if "n_chars" not in stripped_df.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(stripped_df.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and its position in a sequence of at most 1,024 tokens."""
    pieces = packing.tokenize_into_pieces(docs, load_byte_pair_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to the shared work directory."""
    run_dir = f"{get_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write one row per sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="The folder of documents.parquet and labels.parquet."
    )
    parser.add_argument("result", help="A new folder for the sequences.")
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.data_dir)
    packing.assemble_sequences(packed_df).write.parquet(args.result)


if __name__ == "__main__":
    main()

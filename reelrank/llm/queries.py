"""Queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelrank.llm import (
    block_max_search,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality,
    repeated_spans,
    sentence_pieces,
    sharding,
    token_counts,
)
from reelrank.llm.byte_pairs import BytePairTokenizer, resolve_tokenizer_path
from reelrank.llm.frames import prepare_text_bytes

# Hold out the labels of 20% of the ids to evaluate the quality classifier.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")


def load_byte_pair_tokenizer() -> BytePairTokenizer:
    """Load the BPE tokenizer used for token counting and sequence packing."""
    return BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, near_duplicates.SimilaritySettings(4, 80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    classifier = quality.fit(documents, training_labels(spark, data_dir))
    return quality.score_documents(documents, classifier).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(embeddings)
    return nearest_neighbours.search(index, embeddings.filter("vec_id % 100 = 0"), k=10)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's removed duplicate bytes and spans, and hash the remaining bytes."""
    return repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence, based on the tokenization of the whole document."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_by_section(documents, load_byte_pair_tokenizer())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and checksum."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), load_byte_pair_tokenizer()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five quantised inner products for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = block_max_search.build_index(embeddings)
    return block_max_search.search(index, embeddings.filter("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    checksums = prepare_text_bytes(documents).selectExpr(
        "doc_id", "crc32(text) AS text_crc32"
    )
    assignments = sharding.shard_documents(documents).join(
        checksums.hint("merge"), "doc_id"
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document using SentencePiece with BPE-dropout and flag whether it round-trips."""
    model = sentence_pieces.PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))
    encoded = sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )

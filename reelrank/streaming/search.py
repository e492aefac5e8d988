"""Incrementally update the tags of search documents from a stream of tag lines."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from reelrank import schemas
from reelrank.execution import run_in_parallel
from reelrank.operators import catalogue
from reelrank.operators.records import TAG_LINE
from reelrank.sources.tables import Store, Table
from reelrank.streaming.intake import open_topic
from reelrank.sources.upserts import UpsertTable
from reelrank.streaming.runner import (
    MicroBatch,
    LiveJob,
    StreamRunConfig,
    build_key_filter,
)
from reelrank.streaming.tables import open_for_writing


def keep_search_tags(
    spark: SparkSession,
    tag_lines: Table,
    movies: Table,
    tags: Table,
    output: Store,
    run: StreamRunConfig,
) -> LiveJob:
    """Maintain ``live_search_documents``, upserting a document only when its movie gets a new tag.

    A tag may contain the pipe delimiter, so known tags are stored as rows in a state table rather
    than parsed from the document text.
    """
    name = "live_search_documents"
    table = open_for_writing(spark, name, output, run)
    tag_state = UpsertTable(
        run.state("known_tags"), "mid bigint, tag string, added boolean", ("mid", "tag")
    )

    def update_documents(batch: MicroBatch) -> None:
        existing_tags = tag_state.read(spark, before=batch.id, only=batch.having("mid"))
        new_tags = batch.rows.distinct().join(existing_tags, ["mid", "tag"], "anti")
        tag_state.upsert(new_tags.selectExpr("*", "true AS added"), batch.id)
        changed_movie_filter = build_key_filter(
            tag_state.changes(spark, batch.id).select("mid"), batch.size
        )
        aggregated_tags = (
            tag_state.read(spark, before=batch.id + 1, only=changed_movie_filter)
            .groupBy("mid")
            .agg(
                expr(f"{catalogue.JOINED_TAGS} AS tags"),
                expr("count_if(added) AS n_added"),
            )
        )
        documents = table.read(spark, before=0, only=changed_movie_filter).drop(
            "tags", "n_added"
        )
        table.upsert(documents.join(aggregated_tags, "mid"), batch.id)

    stored_tags = tags.read(spark, schemas.TAGS).select("mid", "tag")
    versions = catalogue.stored_versions(movies.read(spark, schemas.MOVIES))
    initial_documents = catalogue.search_documents(versions, stored_tags)
    run_in_parallel(
        spark,
        lambda: table.seed(initial_documents.selectExpr("*", "0L AS n_added")),
        lambda: tag_state.seed(
            stored_tags.distinct().selectExpr("*", "false AS added")
        ),
    )
    lines, ingest_queries = open_topic(spark, tag_lines, schemas.LINES, name, run)
    rejects_name = f"{name}_rejects"
    return LiveJob.start(
        run.handling(
            name, TAG_LINE.well_formed(lines).select("mid", "tag"), update_documents
        ),
        run.appending(
            rejects_name, TAG_LINE.malformed(lines), output.table(rejects_name)
        ),
        *ingest_queries,
        read=lambda: table.read(spark),
    )

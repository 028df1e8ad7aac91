"""Diagnostics for rejected input: failing endpoints and invalid document values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from basketry.functions.numbers import total
from basketry.operators.partitioning import repartition_across_cores
from basketry.sources import documents


def endpoint_health(responses: DataFrame) -> DataFrame:
    """Return request outcomes, delivered order count and last successful fetch time for each endpoint.

    A refresh proceeds with whichever responses are loadable, so orders from an endpoint flagged `is_failing`
    are silently missing from the snapshot.
    """
    is_loadable = documents.is_loadable()
    last_usable_at = F.max(when(is_loadable, col("fetched_at")))
    return (
        documents.judge_responses(repartition_across_cores(responses))
        .groupBy("endpoint_url")
        .agg(
            count("*").alias("requests"),
            count_if(is_loadable).alias("usable"),
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in documents.RESPONSE_FAILURES
            ),
            total(when(is_loadable, documents.order_count())).alias("orders_delivered"),
            last_usable_at.alias("last_usable_at"),
            (~last_usable_at.eqNullSafe(F.max("fetched_at"))).alias("is_failing"),
        )
    )


def document_faults(responses: DataFrame, files: DataFrame) -> DataFrame:
    """List every value that gets a well-formed response or staged file rejected, so its producer can fix it."""
    validated_responses = documents.judge_responses(
        repartition_across_cores(responses)
    ).withColumns(
        {"source": lit("response"), "document": col("response_id").cast("string")}
    )
    validated_files = documents.judge_files(
        repartition_across_cores(files)
    ).withColumns({"source": lit("staged_file"), "document": col("file_name")})
    return documents.faulty_values(
        validated_responses, documents.ANSWER, "source", "document"
    ).union(
        documents.faulty_values(validated_files, documents.STAGED, "source", "document")
    )

"""Price a stream of trip requests and publish the completed rides."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.geo import POSITION, SERVICE_AREA
from fleetlake.functions.times import day_partition_value
from fleetlake.operators.ranking import get_latest_per_key
from fleetlake.operators.trips import price_as_quoted, validate_requests
from fleetlake.schemas import REPORT_ORDER
from fleetlake.sources import files
from fleetlake.sources.lake import append_partitioned, create_empty_df, read_partitions
from fleetlake.sources.topics import Topic
from fleetlake.streaming.queries import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    start_query,
    supervise_queries,
)
from fleetlake.workflows.producer import publish_rides
from fleetlake.workspace import cached, materialize_on_driver, new_folder


class PositionsByDay:
    """Driver positions in the service area, partitioned by day so that a trip lookup reads a single partition.

    Each partition is forward-filled with every driver's last position before that day, regardless of age.
    """

    def __init__(self, reports: DataFrame):
        positions = reports.filter(SERVICE_AREA.contains(POSITION)).select(
            "driver_name",
            *REPORT_ORDER,
            *POSITION,
            day_partition_value("event_time").alias("day"),
        )
        self._schema = positions.schema
        self._path = new_folder(reports.sparkSession, "positions-by-day")
        next_day = F.lead("day").over(Window.partitionBy("driver_name").orderBy("day"))
        latest = get_latest_per_key(
            positions, ["driver_name", "day"], REPORT_ORDER, count=F.count("*")
        )
        with cached(latest.withColumn("next_day", next_day)) as end_of_day_df:
            drivers_per_day = dict(end_of_day_df.groupBy("day").count().collect())
            self._days = F.lit(sorted(drivers_per_day)).cast("array<string>")
            self._driver_days = sum(drivers_per_day.values())
            fill_end_day = F.coalesce("next_day", F.array_max(self._days))
            fill_days = F.filter(
                self._days, lambda day: (day > F.col("day")) & (day <= fill_end_day)
            )
            forward_filled = end_of_day_df.withColumn(
                "day", F.explode(fill_days)
            ).withColumn("count", F.lit(1))
            day_counts = (
                end_of_day_df.unionByName(forward_filled)
                .groupBy("day")
                .agg(F.sum("count").alias("count"))
            )
            append_partitioned(
                positions.unionByName(forward_filled.select(*positions.columns)),
                self._path,
                "day",
                day_counts,
            )

    def near(self, trips: DataFrame, day_counts: DataFrame) -> DataFrame:
        """Return candidate reports for an as-of join with `trips`. `day_counts` holds the trip `count` per `day`."""
        last_reported_day = F.array_max(
            F.filter(self._days, lambda day: day <= F.col("day"))
        )
        positions = read_partitions(
            self._path, self._schema, day_counts.select(last_reported_day.alias("day"))
        )
        if sum(row["count"] for row in day_counts.collect()) > self._driver_days:
            # A backlog with more trips than driver-days needs most positions, so the semi join is not worth its shuffle.
            return positions
        return positions.join(
            trips.select("driver_name").distinct(), "driver_name", "left_semi"
        )


def _with_batch_id_and_day(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("long"),
            "day": day_partition_value("event_time"),
        }
    )


@dataclass(frozen=True)
class TripPricing:
    """Write a stream of `requests`, deduplicated, to the `priced` and `quarantine` tables under `root`.

    Duplicates of a request share its date, so each batch is deduplicated against only its own day partitions. This
    needs no streaming state or watermark and makes batch writes idempotent. `reports` is snapshotted at query start.
    A ride is published twice only if the query fails between publishing a batch and writing its marker file.
    """

    requests: DataFrame
    reports: DataFrame
    tariffs: DataFrame
    topic: Topic
    root: str

    def _rejected(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.filter(F.isnotnull("reason")).select(
            *self.requests.columns, "event_time", "reason"
        )

    def _append_new(
        self, df: DataFrame, table: str, days: DataFrame, day_counts: DataFrame
    ) -> None:
        existing_df = read_partitions(f"{self.root}/{table}", df.schema, days)
        append_partitioned(
            df.join(existing_df, "request_id", "left_anti"),
            f"{self.root}/{table}",
            "day",
            day_counts,
        )

    def _process(
        self, positions: PositionsByDay, batch_df: DataFrame, batch_id: int
    ) -> None:
        with cached(
            validate_requests(batch_df, self.tariffs, as_quoted=True)
        ) as validated_df:
            day_counts = materialize_on_driver(
                validated_df.groupBy(
                    day_partition_value("event_time").alias("day"), "reason"
                ).count()
            )
            days = day_counts.select("day")
            is_valid = F.isnull("reason")
            accepted_df = validated_df.filter(is_valid)
            with cached(
                positions.near(accepted_df, day_counts.filter(is_valid))
            ) as reports:
                priced_df = _with_batch_id_and_day(
                    price_as_quoted(accepted_df, reports), batch_id
                )
                self._append_new(priced_df, "priced", days, day_counts.filter(is_valid))
            self._append_new(
                _with_batch_id_and_day(self._rejected(validated_df), batch_id),
                "quarantine",
                days,
                day_counts.filter(~is_valid),
            )

            if not files.exists(
                batch_df.sparkSession,
                marker_path := f"{self.root}/checkpoint/sent/{batch_id}",
            ):
                stored_df = read_partitions(
                    f"{self.root}/priced", priced_df.schema, days
                )
                publish_rides(
                    stored_df.filter(F.col("batch_id") == batch_id), self.topic
                )
                files.write_text_atomically(batch_df.sparkSession, marker_path, "")

    def start(self, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start or resume the pricing query."""
        positions = PositionsByDay(self.reports)
        writer = self.requests.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._process(positions, batch_df, batch_id)
        )
        return start_query(writer, "trip_pricing", f"{self.root}/checkpoint", trigger)

    def run(self, trigger: str = CATCH_UP) -> DataFrame:
        """Price the available requests and return all priced trips. With an interval `trigger`, run until stopped."""
        supervise_queries(lambda: self.start(trigger))
        return self.priced()

    def _screened_nothing(self) -> DataFrame:
        spark = self.requests.sparkSession
        return validate_requests(
            create_empty_df(spark, self.requests.schema),
            create_empty_df(spark, self.tariffs.schema),
        )

    def _read(self, table: str, like: DataFrame) -> DataFrame:
        spark = self.requests.sparkSession
        path = f"{self.root}/{table}"
        return (
            spark.read.schema(like.schema).parquet(path).select(*like.columns)
            if files.exists(spark, path)
            else like
        )

    def priced(self) -> DataFrame:
        """Return the rides priced so far, with their `event_time` and `quoted_fare`."""
        return self._read(
            "priced",
            like=price_as_quoted(self._screened_nothing(), self.reports.limit(0)),
        )

    def quarantine(self) -> DataFrame:
        """Return the requests that failed validation, with the rejection `reason`."""
        return self._read("quarantine", like=self._rejected(self._screened_nothing()))

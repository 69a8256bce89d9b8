"""Alerts over incoming leg reports: aircraft that turn around too slowly or are no longer heard of.

What is kept between micro-batches is the last report of each aircraft and the latest arrival in
the whole stream. An alert is settled once the aircraft's next report is in. Until then an aircraft
counts as silent when the stream has moved on by more than a day since it arrived, so such an
alert comes without waiting for the aircraft, and goes again if a late report shows it on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.aircraft import minutes_between
from contrail.session import fresh_dir
from contrail.sources import lake as lk
from contrail.streaming.flights import _start
from contrail.streaming.progress import Progress

SLOW_MINUTES = 30
SILENT_MINUTES = 24 * 60
REPORT = ["leg_id", "tail_number", "origin", "dest", "sched_dep_at", "sched_arr_at", "off_block_at", "on_block_at"]


def followed_reports(reports: DataFrame) -> DataFrame:
    """Usable reports in order of ``leg_id``, each with the aircraft's next one as ``next``.

    Reports without aircraft or actual times are left out, and so are repeats: those that are not
    scheduled later than every earlier report of the aircraft.
    """
    order = Window.partitionBy("tail_number").orderBy("leg_id")
    latest = F.max("sched_dep_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    usable = reports.dropna(subset=["tail_number", "off_block_at", "on_block_at"]).select(*REPORT, latest.alias("latest"))
    return (usable.filter(F.col("latest").isNull() | (F.col("sched_dep_at") > F.col("latest"))).drop("latest")
            .withColumn("next", F.lead(F.struct(*REPORT)).over(order)))


def alert_rows(rows: DataFrame, **kinds: F.Column) -> DataFrame:
    """One row per report and kind of alert whose condition holds."""
    raised = F.array_compact(F.array(*(F.when(condition, F.lit(kind)) for kind, condition in kinds.items())))
    return rows.select("leg_id", F.explode(raised).alias("kind"), "tail_number", F.col("dest").alias("airport"), F.col("on_block_at").alias("since"))


def settled_alerts(followed: DataFrame) -> DataFrame:
    """Alerts of reports whose next one is known."""
    ground = minutes_between(F.col("on_block_at"), F.col("next.off_block_at"))
    planned = minutes_between(F.col("sched_arr_at"), F.col("next.sched_dep_at"))
    return alert_rows(followed.filter(F.col("next").isNotNull()),
                      slow=(F.col("next.origin") == F.col("dest")) & (ground - planned > SLOW_MINUTES),
                      silent=minutes_between(F.col("on_block_at"), F.col("next.on_block_at")) > SILENT_MINUTES)


class AircraftAlerts:
    """``foreachBatch`` writer of the alerts; reports come in order of ``leg_id``.

    Each micro-batch writes the alerts it settles and the aircraft's last reports to folders of its
    own, and then records them. A repeated or stopped micro-batch thus never counts twice, and the
    alerts don't depend on how the stream was cut or restarted.
    """

    def __init__(self, lake: lk.Lake, name: str = "aircraft_alerts"):
        self.lake, self.spark = lake, lake.spark
        self.progress = Progress(lake, name)

    def _stored(self, rows: DataFrame, label: str) -> str:
        path = fresh_dir(self.spark, label)
        rows.write.parquet(path)
        return path

    def __call__(self, reports: DataFrame, batch_id: int) -> None:
        if self.progress.done(batch_id):
            return
        state = self.progress.read() or {"newest": None, "last_reports": None, "settled": []}
        newest = reports.agg(F.unix_micros(F.max("on_block_at"))).first()[0]
        newest = max(filter(lambda t: t is not None, (newest, state["newest"])), default=None)
        rows = reports.select(*REPORT)
        if state["last_reports"]:
            rows = rows.unionByName(reports.sparkSession.read.parquet(state["last_reports"]))
        followed = reports.sparkSession.read.parquet(self._stored(followed_reports(rows), "followed-reports"))
        last_reports = self._stored(followed.filter(F.col("next").isNull()).select(*REPORT), "last-reports")
        settled = self._stored(settled_alerts(followed), "settled-alerts")
        self.progress.record(batch_id, newest=newest, last_reports=last_reports, settled=[*state["settled"], settled])

    def alerts(self) -> DataFrame | None:
        """All alerts that hold as of the last recorded micro-batch (None before the first)."""
        state = self.progress.read()
        if state is None:
            return None
        waiting = self.spark.read.parquet(state["last_reports"])
        quiet = minutes_between(F.col("on_block_at"), F.timestamp_micros(F.lit(state["newest"]))) > SILENT_MINUTES
        return self.spark.read.parquet(*state["settled"]).unionByName(alert_rows(waiting, silent=quiet))


def start_aircraft_alerts(reports: DataFrame, lake: lk.Lake, checkpoint: str,
                          trigger: dict | None = None) -> tuple[StreamingQuery, AircraftAlerts]:
    writer = AircraftAlerts(lake)
    return _start(reports.writeStream.foreachBatch(writer), checkpoint, trigger), writer

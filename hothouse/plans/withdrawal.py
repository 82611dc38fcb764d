"""Takes faulty reading files back out of the warehouse and the lake that ``load_then_lake`` keeps.

The warehouse loads the batches that held such files again without them. The lake
keeps sums, so the files' own sums are subtracted and only the folders of sensors
that had lines in them are written anew. The ledger remembers the files: presented again,
they are skipped. Every step replaces what it wrote before, so a withdrawal that
stopped half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.operators.readings import averages_from_partials, daily_partials
from hothouse.plans import incremental as I
from hothouse.plans import lake as L
from hothouse.plans import warehouse as W
from hothouse.plans.reference_sql import day, mean, num
from hothouse.session import new_work_dir
from hothouse.sources.streams import landed_table_stream
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report
from hothouse.streaming.common import run_to_end
from hothouse.streaming.ledger import kept_summary, lines_of, read_ledger, record_files, recorded_files, unseen_files

#: Ledger entries under this batch name keep a stage from taking the files again.
MARK = "withdrawn_"

#: Lake folders that sensors share. A day's files hold lines of nearly every sensor, so with a folder for each
#: a withdrawal would write as many files anew as there are sensors.
LAKE_FOLDERS = 256


def withdraw_files(lines: DataFrame, faulty: Column, report: DataFrame, crm: DataFrame, work_dir: str, name: str) -> None:
    """Withdraw the files of ``lines`` (all landed lines, with ``part``) that ``faulty`` picks; ``name`` names the withdrawal."""
    # The faulty lines of a file and its others are summarised apart, in one pass over all lines.
    apart = F.struct("part", F.coalesce(faulty, F.lit(False)).alias("faulty"))
    summary = kept_summary(lines.withColumn("part", apart), f"{work_dir}/files/{MARK}{name}")
    bad_files = summary.where("part.faulty").withColumn("part", F.col("part.part"))
    _from_warehouse(lines, _whole_files(summary), bad_files, report, crm, work_dir, name)
    _from_lake(lines.where(faulty), bad_files, f"{work_dir}/averages", f"{work_dir}/ledger", name)


def _whole_files(summary: DataFrame) -> DataFrame:
    """The summary of each file, from those of its faulty and its other lines."""
    return summary.groupBy("file_path", F.col("part.part").alias("part")).agg(
        F.max("written_at").alias("written_at"), F.sum("line_count").alias("line_count"),
        F.sum("checksum").cast("decimal(38,0)").alias("checksum"))


def _from_warehouse(lines: DataFrame, files: DataFrame, bad_files: DataFrame, report: DataFrame, crm: DataFrame, work_dir: str,
                    name: str) -> None:
    spark, ledger_dir = lines.sparkSession, f"{work_dir}/ledger"
    record_files(bad_files, ledger_dir, "warehouse", f"{MARK}{name}")
    loads = read_ledger(spark, ledger_dir).where((F.col("stage") == "warehouse") & ~F.col("batch_id").startswith(MARK)).checkpoint()
    touched = loads.join(bad_files.select("file_path").distinct(), "file_path", "left_semi").select("batch_id").distinct()
    for batch in sorted(r.batch_id for r in touched.collect()):
        own = recorded_files(files, loads.where(F.col("batch_id") == batch), "warehouse")
        marked = read_ledger(spark, ledger_dir).where(F.col("batch_id").startswith(MARK))
        good = unseen_files(own, marked, "warehouse", batch)
        W.load_batch(lines_of(lines, good).drop("part"), report, crm, f"{work_dir}/warehouse", batch)
        record_files(good, ledger_dir, "warehouse", batch)


def _from_lake(bad: DataFrame, bad_files: DataFrame, averages_dir: str, ledger_dir: str, name: str) -> None:
    spark = bad.sparkSession
    ledger = read_ledger(spark, ledger_dir)
    counted = unseen_files(recorded_files(bad_files, ledger, "lake"), ledger, "withdrawn", name)
    sums = daily_partials(lines_of(bad, counted))
    negative = [F.struct(*[F.negate(F.col(c)[part]).alias(part) for part in ("exact", "rest")]).alias(c) if c.startswith("sum_")
                else F.negate(c).alias(c) for c in sums.columns if c not in ("sensor_number", "reading_date")]
    path = f"{averages_dir}/{I.CORRECTIONS}/batch_id={name}"
    sums.select("sensor_number", "reading_date", *negative).write.mode("overwrite").parquet(path)
    now = remaining_partials(spark, averages_dir)
    modulus = I.lake_modulus(spark, averages_dir)
    touched = spark.read.schema(I.PARTIALS_SCHEMA).parquet(path).select(L.sensor_folder(modulus).alias("touched")).distinct()
    same = L.sensor_folder(modulus).eqNullSafe(F.col("touched"))
    emptied = touched.join(now, same, "left_anti")
    whole = not emptied.isEmpty()  # a folder without lines must go, so the lake is written as a whole
    current = I.current_partials(spark, averages_dir)  # not ``now``: a task would then hold its sums twice
    L.write_lake(averages_from_partials(current if whole else current.join(touched, same, "left_semi")), f"{averages_dir}/lake", modulus, not whole)
    record_files(counted, ledger_dir, "withdrawn", name)


def remaining_partials(spark: SparkSession, averages_dir: str) -> DataFrame:
    """Sums of the sensors and days that still have lines, one row for each."""
    return I.merged_partials(I.current_partials(spark, averages_dir)).where("line_count > 0")


def withdraw_reading_files(spark: SparkSession, root: str, written_on: str = "2025-05-10") -> DataFrame:
    """Daily averages after all files are loaded and those written on one UTC day are withdrawn."""
    work, report, crm = new_work_dir(spark, "withdrawal"), sensor_report(spark, root), crm_customers(spark, root)
    run_to_end(I.load_then_lake(landed_table_stream(spark, f"{root}/landed_reading[s].parquet"), report, crm, work, f"{work}/checkpoint",
                                lake_modulus=LAKE_FOLDERS))
    lines = landed_readings(spark, root).select("*", F.col("_metadata.file_path").alias("part"))
    faulty = F.floor(F.unix_seconds("written_at") / 86_400) == F.unix_date(F.lit(written_on).cast("date"))
    withdraw_files(lines, faulty, report, crm, work, written_on)
    days = I.daily_counts_and_averages(I.current_partials(spark, f"{work}/averages"))
    return days.withColumnRenamed("reading_count", "line_count").where("line_count > 0")


WITHDRAW_READING_FILES_SQL = f"""SELECT sensor_number, {day('"timestamp"')} AS reading_date, count(*) AS line_count,
       {mean(num('ambient_temperature'))} AS avg_temp, {mean(num('humidity'))} AS avg_humidity,
       {mean(num('photosensor'))} AS avg_light_level
FROM landed_readings WHERE CAST(timezone('UTC', written_at) AS DATE) <> DATE '2025-05-10' GROUP BY 1, 2"""

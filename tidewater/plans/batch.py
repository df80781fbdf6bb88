"""Batch jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefmt import utc_date
from tidewater.operators import collaboration as C
from tidewater.operators import developers as D
from tidewater.operators import events as E
from tidewater.operators import fields as FI
from tidewater.operators import ingest as I
from tidewater.operators import metrics as M
from tidewater.operators import monitoring as MON
from tidewater.operators import ranking as R
from tidewater.operators import sentiment as SE
from tidewater.operators import summary as SUM
from tidewater.operators import tracing as TR
from tidewater.operators import upkeep as U
from tidewater.operators import wire as W
from tidewater.sources import feeds
from tidewater.sources.tables import parquet_scan as scan_table
from tidewater.sources.tables import read_table, table_path
from tidewater.sources.topics import read_topic_table


# ---------------------------------------------------------------- inputs


def topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topics' records (``<prefix>.*``) of the stored broker log."""
    return read_topic_table(spark, table_path(tables_dir, "event_messages"))


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def framed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "framed_messages")


def page_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat, timed events of every event-topic record."""
    return E.event_rows(topic_table(spark, tables_dir))


def commits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.explode_commits(events_table(spark, tables_dir))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schema_catalog")


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_archive")


def elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.page_elements(page_table(spark, tables_dir))


# ---------------------------------------------------------------- topics and events


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_table(spark, tables_dir)


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_events(topic_table(spark, tables_dir))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.flatten_events(topic_table(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.event_time(topic_table(spark, tables_dir))


def explode_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commits_table(spark, tables_dir)


def event_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored flat event row of every event-topic record."""
    return events_table(spark, tables_dir)


def commit_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentiment-labelled row per commit element, with its UTC date."""
    commits = commits_table(spark, tables_dir).select(
        *SE.COMMIT_KEY, "repo_name", "sha", "message", "event_ts"
    )
    labelled = SE.labelled_commits(commits, lexicon(spark, tables_dir))
    return labelled.select(
        *SE.COMMIT_KEY, "repo_name", "sha", "message", "event_ts", "sentiment",
        utc_date(F.col("event_ts")).alias("date"),
    )


# ---------------------------------------------------------------- windowed metrics


def events_by_repo_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.events_by_repo_1h(events_table(spark, tables_dir))


def types_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.types_1h(events_table(spark, tables_dir))


def types_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.types_24h(events_table(spark, tables_dir))


def commits_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.commits_1h(commits_table(spark, tables_dir))


def tz_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tz_24h(events_table(spark, tables_dir))


def labelled_commit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit rows with what the commit metrics need: repository, event time,
    whether a message is present (as ``message``, null when absent), label.

    The message text itself is only tokenised, not carried through the
    scoring aggregation, which therefore stays a hash aggregate over
    fixed-width values except for the repository name.
    """
    commits = commits_table(spark, tables_dir).select(
        *SE.COMMIT_KEY, "repo_name", "event_ts", F.col("message").alias("_t_message"),
        F.when(F.col("message").isNotNull(), F.lit(True)).alias("message"),
    )
    return SE.labelled_commits(commits, lexicon(spark, tables_dir), message_col="_t_message")


def sentiment_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = commits_table(spark, tables_dir).select(
        *SE.COMMIT_KEY, "event_ts", F.col("message").alias("_t_message"),
        F.when(F.col("message").isNotNull(), F.lit(True)).alias("message"),
    )
    labelled = SE.labelled_commits(commits, lexicon(spark, tables_dir), message_col="_t_message")
    return M.sentiment_1h(labelled)


def metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six metrics in the long layout, computed in one batch."""
    return M.all_metrics(
        events_table(spark, tables_dir), commits_table(spark, tables_dir), labelled_commit_rows(spark, tables_dir)
    )


def active_actors_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.active_actors_1h(events_table(spark, tables_dir))


def fork_bursts_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fork_bursts_1h(events_table(spark, tables_dir))


def language_trends_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.language_trends_24h(events_table(spark, tables_dir), read_table(spark, tables_dir, "repo_languages"))


def developer_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.developer_skills(events_table(spark, tables_dir), read_table(spark, tables_dir, "repo_languages"))


def developer_timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.developer_timezones(archive(spark, tables_dir))


def field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.field_drift(topic_table(spark, tables_dir))


def dependency_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.dependency_health(topic_table(spark, tables_dir))


def collaboration_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.collaboration_rank(archive(spark, tables_dir))


def credential_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaked credentials in the stored documents, read as commit messages."""
    return U.credential_leaks(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def top_repos_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_repos_per_hour(events_by_repo_1h(spark, tables_dir))


def approx_top_repos_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_top_repos_per_hour(events_table(spark, tables_dir))


def mixed_format_types_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly type counts over JSON topics and decoded framed-Avro topics together."""
    json_events = events_table(spark, tables_dir).select("id", "type", "event_ts")
    framed = framed_table(spark, tables_dir)
    decoded = W.framed_events(W.decode_framed(framed, catalog(spark, tables_dir)))
    return M.types_1h(json_events.unionByName(decoded.select("id", "type", "event_ts")))


# ---------------------------------------------------------------- sentiment


def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.sentiment_score(commits_table(spark, tables_dir), lexicon(spark, tables_dir))


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.sentiment_label(commits_table(spark, tables_dir), lexicon(spark, tables_dir))


def scorer_comparison(
    spark: SparkSession, tables_dir: str, scorer: SE.Scorer = SE.score_without_negation
) -> DataFrame:
    """Commits per pair of labels that the lexicon scorer and ``scorer`` give them."""
    commits = commits_table(spark, tables_dir).select(*SE.COMMIT_KEY, "message")
    return SE.scorer_comparison(commits, lexicon(spark, tables_dir), scorer)


def rule_based_sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = commits_table(spark, tables_dir).select(*SE.COMMIT_KEY, "message")
    scored = SE.rule_based_score(commits, SE.COMMIT_KEY, lexicon(spark, tables_dir))
    return scored.select(*SE.COMMIT_KEY, "score")


# ---------------------------------------------------------------- stored-table summaries


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "event_archive"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.table_profile(archive(spark, tables_dir))


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.type_distribution(archive(spark, tables_dir))


def commit_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.commit_total(archive(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.sentiment_distribution(archive(spark, tables_dir), lexicon(spark, tables_dir))


def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.events_per_minute(archive(spark, tables_dir))


def top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.top_repos(archive(spark, tables_dir))


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUM.report_tables(archive(spark, tables_dir))


# ---------------------------------------------------------------- feed ingest


def feed_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_page_scan(page_table(spark, tables_dir))


def require_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.require_id(elements(spark, tables_dir))


def new_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.new_since_cursor(elements(spark, tables_dir))


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.route_by_type(elements(spark, tables_dir))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.encode_json(elements(spark, tables_dir))


def dead_letter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the JSON ingest (Avro off): elements that are not objects."""
    return I.dead_letter_split(elements(spark, tables_dir))


def dead_letter_split_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the ingest with Avro encoding on."""
    return I.dead_letter_split(elements(spark, tables_dir), catalog(spark, tables_dir), avro=True)


def feed_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_to_topics(elements(spark, tables_dir))


def ingest_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = page_table(spark, tables_dir)
    return I.ingest_accounting(feeds.distinct_pages(pages), feeds.page_elements(pages))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_gaps(elements(spark, tables_dir))


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sighting of every publishable id, as a batch over all landed pages."""
    return I.first_sightings(elements(spark, tables_dir))


# ---------------------------------------------------------------- wire formats


def schema_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.schema_by_type(flatten_events(spark, tables_dir), catalog(spark, tables_dir))


def schema_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.schema_by_id(framed_table(spark, tables_dir), catalog(spark, tables_dir))


def encode_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = E.parse_records(topic_table(spark, tables_dir)).filter(~F.col("bad"))
    return W.encode_avro(usable, catalog(spark, tables_dir))


def encode_framed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.encode_framed(encode_avro(spark, tables_dir))


def decode_framed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.decode_framed_rows(
        framed_table(spark, tables_dir), catalog(spark, tables_dir)
    )


def topic_to_framed_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.topic_to_framed_avro(topic_table(spark, tables_dir), catalog(spark, tables_dir))


def framed_topic_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    framed = framed_table(spark, tables_dir)
    return W.framed_events(W.decode_framed(framed, catalog(spark, tables_dir)))


# ---------------------------------------------------------------- headers and tracing


def headers_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.headers_to_map(topic_table(spark, tables_dir))


def map_to_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.map_to_headers(TR.headers_to_map(topic_table(spark, tables_dir)))


def trace_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trace_spans(flatten_events(spark, tables_dir))


def trace_coverage_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trace_coverage_1h(TR.trace_spans(events_table(spark, tables_dir)))


# ---------------------------------------------------------------- monitoring


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.ingest_throughput(topic_table(spark, tables_dir))


def dead_letter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.dead_letter_reasons(all_records(spark, tables_dir))


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.ingest_lag_quantiles(events_table(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.redelivered_records(all_records(spark, tables_dir))


def late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.late_data(events_table(spark, tables_dir))


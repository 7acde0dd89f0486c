"""Jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the five input tables
(``player_events``, ``game_metadata``, ``store_stats``,
``metadata_responses``, ``store_responses``, one Parquet table each) and
returns the DataFrame of one result.  They are thin: open the inputs, build
what the result needs, call the operator.  Jobs that write tables take a folder
for them, ``out_dir``, and replace the tables of an earlier run there; without
one they write to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questline import schemas
from questline.operators import catalog, churn, cleaning, engagement, experiment, forecast, presence, purchases, quality, related, reports, resample
from questline.operators import segments, star, titles
from questline.plans import stages
from questline.plans.inputs import open_star
from questline.session import new_work_dir, reliable_checkpoint
from questline.sources import responses, tables
from questline.sources.store import TableStore


def dim_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_star(spark, data_dir).dim_games


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_star(spark, data_dir).dim_players


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_star(spark, data_dir).fact_sessions


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_star(spark, data_dir).dim_date


def fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return purchases.fact_purchases(s.inputs.events, s.player_keys, s.dim_games)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = open_star(spark, data_dir).inputs
    return catalog.catalog_history(inputs.events, inputs.metadata, inputs.responses("metadata_responses"))


def warehouse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.warehouse_check(open_star(spark, data_dir).game_sessions)


def orphan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return star.orphan_games(s.inputs.events, s.dim_games)


def nearest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return titles.nearest_titles(s.inputs.events, s.dim_games)


def daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_active(open_star(spark, data_dir).sessions)


def game_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return engagement.game_engagement(s.game_sessions, s.dim_games)


def approx_game_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return engagement.approx_game_engagement(s.game_sessions, s.dim_games)


def player_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.player_type_stats(open_star(spark, data_dir).sessions)


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.hourly_pattern(open_star(spark, data_dir).sessions)


def regional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.regional_stats(open_star(spark, data_dir).sessions)


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekend_split(open_star(spark, data_dir).sessions)


def dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.dau_trend(engagement.daily_active(open_star(spark, data_dir).sessions))


def approx_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    events = open_star(spark, data_dir).inputs.events
    return engagement.approx_daily_active(star.session_rows(events))


def active_players_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.active_players_cube(open_star(spark, data_dir).sessions)


def related_games(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = open_star(spark, data_dir).inputs
    return related.related_games(inputs.events, inputs.metadata)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.cohort_retention(open_star(spark, data_dir).inputs.events)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.peak_concurrency(open_star(spark, data_dir).inputs.events)


def revenue_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.revenue_by_cohort(open_star(spark, data_dir).inputs.events)


def player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.player_survival(open_star(spark, data_dir).inputs.events)


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.unusual_accounts(open_star(spark, data_dir).inputs.events)


# ------------------------------------------------------------- experiment


def _arm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return experiment.arm_sessions(s.sessions, s.player_arms)


def ab_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_assign(open_star(spark, data_dir).player_keys)


def ab_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_groups(_arm_values(spark, data_dir))


def approx_ab_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_groups(_arm_values(spark, data_dir), approximate=True)


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_test(_arm_values(spark, data_dir))


def ab_test_median_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.median_interval(_arm_values(spark, data_dir))


def ab_test_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return experiment.ab_test(experiment.per_player_values(s.sessions, s.player_arms), metric="player_mean_session_mins")


def ab_test_sessions_by_arm_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return experiment.daily_arm_means(s.sessions, s.player_arms)


# ------------------------------------------------------------------ churn


def _churn_inputs(spark: SparkSession, data_dir: str):
    features = churn.churn_features(open_star(spark, data_dir).dim_players)
    split = churn.stratified_split(features)
    return features, split


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_features(open_star(spark, data_dir).dim_players)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _churn_inputs(spark, data_dir)[1]


def churn_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    features, split = _churn_inputs(spark, data_dir)
    return churn.fit_scaling(churn.training_rows(features, split), churn.FEATURES).to_frame(spark)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    features, split = _churn_inputs(spark, data_dir)
    return churn.fit_churn_model(features, split).coefficient_frame(spark)


def _test_scores(spark: SparkSession, data_dir: str):
    features, split = _churn_inputs(spark, data_dir)
    model = churn.fit_churn_model(features, split)
    return churn.scored(churn.test_rows(features, split), model), model


def churn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, model = _test_scores(spark, data_dir)
    return churn.churn_metrics(scores, model.n_train, model.n_test)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.classification_report(_test_scores(spark, data_dir)[0])


def churn_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_importance(churn_model(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    players = open_star(spark, data_dir).dim_players
    features = churn.churn_features(players)
    model = churn.fit_churn_model(features, churn.stratified_split(features))
    return churn.churn_scores(players, model)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.churn_forecast(open_star(spark, data_dir).inputs.events)


# ------------------------------------------------------------ segmentation


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_features(open_star(spark, data_dir).dim_players)


def segment_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_elbow(segment_features(spark, data_dir))


def _segment_run(spark: SparkSession, data_dir: str):
    players = open_star(spark, data_dir).dim_players
    clusters, _ = segments.segment_fit(segments.segment_features(players))
    return players, clusters


def segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_run(spark, data_dir)[1]


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profiles(*_segment_run(spark, data_dir))


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.label_segments(segments.segment_profiles_raw(*_segment_run(spark, data_dir)))


def segment_players(spark: SparkSession, data_dir: str) -> DataFrame:
    players, clusters = _segment_run(spark, data_dir)
    labels = segments.label_segments(segments.segment_profiles_raw(players, clusters))
    return segments.segment_players(players, clusters, labels)


# ----------------------------------------------------------------- reports


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_report(hourly_pattern(spark, data_dir))


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_report(regional_stats(spark, data_dir))


def player_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = open_star(spark, data_dir).sessions
    return reports.player_type_report(engagement.player_type_stats(fact), fact)


def predictor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.predictor_report(churn_importance(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_report(segment_profiles(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    # Six aggregates read these columns; kept once, they spare the log five more scans.
    fact = reliable_checkpoint(
        s.game_sessions.select("player_id", "game_key", "date", "hour", "region", "player_type", "duration_mins")
    )
    daily = engagement.daily_active(fact)
    players, clusters = s.dim_players, segments.segment_fit(segments.segment_features(s.dim_players))[0]
    return reports.headline_findings(
        engagement.player_type_stats(fact),
        daily,
        engagement.dau_trend(daily, rounded=False),
        engagement.hourly_pattern(fact),
        engagement.game_engagement(fact, s.dim_games),
        engagement.regional_stats(fact),
        segments.segment_profiles(players, clusters),
    )


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = open_star(spark, data_dir)
    return reports.kpi_tiles(s.inputs.events, s.dim_players, s.sessions, s.dim_date)


# ------------------------------------------------------ sources and quality


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_events(spark, tables.table_path(data_dir, "player_events"))


def read_game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat catalog; the catalog parsed from the fetch responses is the fallback."""
    return open_star(spark, data_dir).inputs.metadata


def read_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat store table; the table parsed from the fetch responses is the fallback."""
    return open_star(spark, data_dir).inputs.stats


def parse_game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_game_metadata(open_star(spark, data_dir).inputs.responses("metadata_responses"))


def parse_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_store_stats(open_star(spark, data_dir).inputs.responses("store_responses"))


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_census(
        {name: spark.read.parquet(tables.table_path(data_dir, name)) for name in schemas.INPUT_TABLES}
    )


def validate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule counts; the clean and quarantined rows are written to a fresh work folder."""
    events = read_events(spark, data_dir)
    clean, quarantine = quality.split_events(events)
    store = TableStore(spark, out_dir or new_work_dir(spark, "validated_events"))
    stages.write_tables(store, {"clean_events": clean, "quarantined_events": quarantine})
    return quality.rule_violations(events)


def clean_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned log, written as a table; faulty rows go to a table beside it with the rules they break."""
    inputs = open_star(spark, data_dir).inputs
    valid, quarantine = quality.split_events(inputs.events)
    store = TableStore(spark, out_dir or new_work_dir(spark, "cleaned_events"))
    stages.write_tables(store, {"clean_events": cleaning.clean_events(valid, inputs.metadata), "quarantined_events": quarantine})
    return store.read("clean_events")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_events(open_star(spark, data_dir).inputs.events)


def upsert_game_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the responses into the catalog and write the merged catalog as its new version."""
    inputs = open_star(spark, data_dir).inputs
    merged = catalog.upsert_game_metadata(inputs.metadata, inputs.responses("metadata_responses"))
    store = TableStore(spark, out_dir or new_work_dir(spark, "catalogs"))
    store.write("game_metadata", merged)
    return store.read("game_metadata")


def upsert_store_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the responses into the store table and write the merged table as its new version."""
    inputs = open_star(spark, data_dir).inputs
    merged = catalog.upsert_store_stats(inputs.stats, inputs.responses("store_responses"))
    store = TableStore(spark, out_dir or new_work_dir(spark, "catalogs"))
    store.write("store_stats", merged)
    return store.read("store_stats")


# ------------------------------------------------------------------ stages


def write_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    s = open_star(spark, data_dir)
    built = {"dim_games": s.dim_games, "dim_players": s.dim_players, "fact_sessions": s.fact_sessions, "dim_date": s.dim_date}
    store = TableStore(spark, out_dir or new_work_dir(spark, "warehouse"))
    return stages.write_tables(store, built, {"fact_sessions": ("date",)})


def warehouse_sql(spark: SparkSession, data_dir: str, query: str = stages.PLAY_BY_GENRE) -> DataFrame:
    """Rows of a SQL query over a written warehouse; by default, monthly play and churned players per genre."""
    _, warehouse_root = _warehouse(spark, data_dir)
    return stages.query_warehouse(spark, warehouse_root, query)


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw, star and analysis tables exported as CSV folders with a header.

    The star schema is written first, so that the analysis tables read it instead of building it anew for each.
    """
    s = open_star(spark, data_dir)
    warehouse = new_work_dir(spark, "warehouse")
    write_warehouse(spark, data_dir, warehouse)
    written = stages.StarTables.read(TableStore(spark, warehouse))
    frames = {
        "player_events": s.inputs.events,
        "game_metadata": s.inputs.metadata,
        "store_stats": s.inputs.stats,
        **{name: getattr(written, name) for name in stages.STAR_TABLES},
        **stages.analysis_results(written),
    }
    return stages.export_csv(frames, out_dir or new_work_dir(spark, "export"))


def _paths(data_dir: str) -> tuple[str, str, str]:
    return tuple(tables.table_path(data_dir, n) for n in ("player_events", "metadata_responses", "store_responses"))


def ingest_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stages.ingest_stage(spark, *_paths(data_dir), out_dir or new_work_dir(spark, "raw"))


def _landed(spark: SparkSession, data_dir: str) -> str:
    """A raw folder with the event log and the flat catalogs."""
    raw_root = new_work_dir(spark, "raw")
    inputs = open_star(spark, data_dir).inputs
    frames = {"events": inputs.events, "game_metadata": inputs.metadata, "store_stats": inputs.stats}
    stages.write_tables(TableStore(spark, raw_root), frames)
    return raw_root


def _fallbacks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The catalogs as the fetch responses have them."""
    inputs = open_star(spark, data_dir).inputs
    return (
        responses.parse_game_metadata(inputs.responses("metadata_responses")),
        responses.parse_store_stats(inputs.responses("store_responses")),
    )


def transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star from the flat catalogs (the parsed responses are the fallback)."""
    counts, _ = stages.transform_stage(
        spark, _landed(spark, data_dir), new_work_dir(spark, "warehouse"), *_fallbacks(spark, data_dir), new_work_dir(spark, "export")
    )
    return counts


def _warehouse(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    raw_root, warehouse_root = _landed(spark, data_dir), new_work_dir(spark, "warehouse")
    stages.transform_stage(spark, raw_root, warehouse_root, *_fallbacks(spark, data_dir))
    return raw_root, warehouse_root


def analysis_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    _, warehouse_root = _warehouse(spark, data_dir)
    return stages.analysis_stage(spark, warehouse_root, new_work_dir(spark, "results"))


def report_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_root, warehouse_root = _warehouse(spark, data_dir)
    results_root = new_work_dir(spark, "results")
    stages.analysis_stage(spark, warehouse_root, results_root)
    return stages.report_stage(spark, results_root, warehouse_root, raw_root, new_work_dir(spark, "reports"))


def full_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    inputs = open_star(spark, data_dir).inputs
    flat_metadata = tables.read_declared(spark, inputs.path("game_metadata"), schemas.GAME_METADATA, required=[])
    flat_stats = tables.read_declared(spark, inputs.path("store_stats"), schemas.STORE_STATS, required=[])
    return stages.full_run(spark, *_paths(data_dir), flat_metadata, flat_stats, out_dir or new_work_dir(spark, "run"))

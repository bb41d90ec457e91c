"""Job entry points that take storage paths. Each is a subcommand of :mod:`flagfall.cli`."""

from flagfall.commands import audits, loads, models, repairs, reports, streams

COMMANDS = (
    loads.ingest,
    loads.load,
    loads.run,
    loads.backfill,
    loads.serve,
    loads.request_status,
    loads.load_zone_history,
    loads.load_labels,
    loads.publish_gated,
    loads.publish_release,
    loads.roll_back,
    loads.refresh_summary,
    repairs.add_column,
    repairs.compact,
    repairs.run_upkeep,
    repairs.recluster,
    repairs.keep_latest_load,
    repairs.recover_strays,
    repairs.merge_facts,
    repairs.reload_stale,
    repairs.infer_members,
    audits.audit_files,
    audits.audit_bronze,
    audits.inspect_files,
    audits.inspect_bronze,
    audits.diff_files,
    streams.follow_landing,
    streams.follow_bronze,
    streams.watch_rejects,
    streams.reject_alerts,
    reports.report,
    reports.query,
    models.train,
    models.predict,
    models.forecast,
)

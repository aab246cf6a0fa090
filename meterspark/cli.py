"""Command-line interface with one subcommand per job and options for each job parameter."""

import argparse
import inspect
import json
import logging
import time
from collections import ChainMap
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.times import PeakHours
from meterspark.layouts import Layout
from meterspark.plans.backfill import (
    batches,
    corrections,
    end_to_end,
    imports,
    in_place,
    previews,
    transaction,
    withdrawal,
)
from meterspark.plans.exports import bulk, prepare, refresh
from meterspark.plans.exports import checks as upload_checks
from meterspark.plans.history import cleaning, inspection
from meterspark.plans.recorder import databases, households, settings, snapshots
from meterspark.plans.reports import faults, learning, usage
from meterspark.plans.staging import checks as staging_checks
from meterspark.plans.staging import delivery
from meterspark.presets import LAYOUTS
from meterspark.session import create_session
from meterspark.sources.catalog import TableNames
from meterspark.sources.recorder_scripts import ON_CONFLICT_UPDATE_SUM
from meterspark.sources.series_files import SERIES_LAYOUT
from meterspark.sources.uploads import SITE_ID_PATTERN, Uploads, read_upload_files
from meterspark.streaming import loads, monitoring, rollover
from meterspark.streaming.upserts import StreamOptions
from meterspark.workspace import scratch_scope

JOB_MODULES = (
    *(
        prepare,
        refresh,
        upload_checks,
        delivery,
        staging_checks,
        cleaning,
        inspection,
        settings,
    ),
    *(
        imports,
        in_place,
        corrections,
        previews,
        transaction,
        batches,
        end_to_end,
        databases,
        households,
        snapshots,
    ),
    *(usage, faults, learning, loads, monitoring, rollover),
)
# These jobs have additional required arguments: the files, households or run to process.
TARGET_DIR_JOBS = (
    bulk.prepare_bulk_files,
    corrections.fill_gaps_in_place,
    corrections.undo_run_in_place,
    corrections.withdraw_sites_in_place,
    households.import_into_backups,
    in_place.import_sites,
    withdrawal.withdraw_sites,
)

_SITE_OPTION = {
    "type": int,
    "help": "the site that the files belong to, unless their paths hold /site_id=N/",
}
_LAYOUT_HELP = f"a JSON description file, or one of: {', '.join(LAYOUTS)}"

# Maps each job parameter to its command-line options.
OPTIONS = {
    "target": {
        "--target": {
            "help": "folder to publish in; give the data folder to update its tables",
            "required": True,
        }
    },
    "now": {
        "--now": {
            "type": int,
            "help": "the import's present in epoch seconds; by default the current time",
        }
    },
    "dry_run": {
        "--dry-run": {
            "action": "store_true",
            "help": "compute everything and publish nothing",
        }
    },
    "batches": {"--batches": {"type": int, "help": "number of batches of sites"}},
    "snapshot_target": {
        "--snapshot-target": {"help": "target in which the snapshot was taken"}
    },
    "database": {
        "--database": {
            "type": Path,
            "help": "JSON file with the JDBC options and site_id of a database",
        }
    },
    "dialect": {
        "--dialect": {
            "choices": list(ON_CONFLICT_UPDATE_SUM),
            "help": "the SQL dialect of the scripts",
        }
    },
    "description": {"--layout": {"action": "append", "help": _LAYOUT_HELP}},
    "layouts": {
        "--layout": {
            "action": "append",
            "help": f"{_LAYOUT_HELP}, {SERIES_LAYOUT}; may be repeated",
        }
    },
    "uploads": {
        "--layout": {
            "action": "append",
            "help": f"the layout of the files: {_LAYOUT_HELP}",
        },
        "--files": {
            "help": "read the files that match this pattern, all of one --layout, instead of the upload tables"
        },
        "--site": _SITE_OPTION,
    },
    "site": {"--site": _SITE_OPTION},
    "sites": {
        "--sites": {
            "type": int,
            "nargs": "+",
            "required": True,
            "help": "the households' ids",
        }
    },
    "run_no": {
        "--run-no": {
            "type": int,
            "required": True,
            "help": "the run's number in the log of changes",
        }
    },
    "only_sites": {
        "--only-sites": {
            "type": int,
            "nargs": "+",
            "help": "leave all other households as they are",
        }
    },
    "files": {
        "--files": {"required": True, "help": "path or pattern of the delivery's files"}
    },
    "backups": {
        "--backups": {
            "required": True,
            "help": "path or pattern of the backups and database files",
        }
    },
    "names": {
        "--tables": {
            "nargs": 3,
            "metavar": TableNames._fields,
            "help": "the tables' names in the catalog",
        }
    },
    "quiet_days": {
        "--quiet-days": {
            "type": int,
            "help": "days without a load after which a household goes early",
        }
    },
    "peak": {
        "--peak-days": {
            "type": int,
            "nargs": "+",
            "default": PeakHours.days,
            "help": "0 is Monday",
        },
        "--peak-hours": {
            "type": int,
            "nargs": 2,
            "default": (PeakHours.from_hour, PeakHours.until_hour),
            "metavar": "HOUR",
        },
    },
    "options": {
        "--files-per-batch": {
            "type": int,
            "help": "the most input files in one micro-batch",
        },
        "--interval": {
            "help": "keep running, with a micro-batch at this interval, such as '5 minutes'"
        },
    },
}


def _is_job(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters.values())
    return (
        not name.startswith("_")
        and [parameter.name for parameter in parameters[:2]] == ["spark", "data_dir"]
        and all(
            parameter.default is not parameter.empty for parameter in parameters[2:]
        )
    )


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job module functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(name, function)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterspark", description="Load, repair and analyse meter history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        find_jobs() | {job.__name__: job for job in TARGET_DIR_JOBS}
    ).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", default=".", help="folder of the fleet's tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the returned rows to, instead of showing a few",
        )
        flags = ChainMap(
            *(
                OPTIONS.get(parameter, {})
                for parameter in inspect.signature(job).parameters
            )
        )
        for flag, flag_kwargs in flags.items():
            subparser.add_argument(flag, **flag_kwargs)
    return parser


def _layouts(names: Sequence[str] | None) -> list[Layout]:
    layout_names = [name for name in names or () if name != SERIES_LAYOUT]
    if unknown := [
        name
        for name in layout_names
        if name not in LAYOUTS and not Path(name).is_file()
    ]:
        raise SystemExit(f"Unknown layout {', '.join(unknown)}; give {_LAYOUT_HELP}")
    return [
        LAYOUTS.get(name) or Layout.from_json(Path(name).read_text(encoding="utf-8"))
        for name in layout_names
    ]


def _uploads(spark: SparkSession, args: argparse.Namespace) -> Uploads | None:
    if not args.files:
        return None
    if len(args.layout or ()) != 1:
        raise SystemExit("--files needs exactly one --layout")
    [(name, store)] = [
        (layout.name, layout.store) for layout in _layouts(args.layout)
    ] or [(SERIES_LAYOUT, "text")]
    return read_upload_files(
        spark,
        args.files,
        name,
        store,
        SITE_ID_PATTERN if args.site is None else args.site,
    )


def _resolve_argument(
    parameter: str, spark: SparkSession, args: argparse.Namespace
) -> object:
    """Return the value for a job parameter, or ``None`` to use its default."""
    match parameter:
        case "now":
            return int(time.time()) if args.now is None else args.now
        case "database":
            return args.database and json.loads(
                args.database.read_text(encoding="utf-8")
            )
        case "description":
            return next(iter(_layouts(args.layout)), None)
        case "layouts":
            return _layouts(args.layout) or None
        case "uploads":
            return _uploads(spark, args)
        case "names":
            return args.tables and TableNames(*args.tables)
        case "peak":
            return PeakHours(tuple(args.peak_days), *args.peak_hours)
        case "options":
            return StreamOptions(args.files_per_batch, args.interval)
    return getattr(args, parameter, None)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    with scratch_scope(spark):
        job_kwargs = {
            name: _resolve_argument(name, spark, args)
            for name in inspect.signature(args.job).parameters
        }
        result = args.job(
            spark,
            args.data,
            **{name: value for name, value in job_kwargs.items() if value is not None},
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)

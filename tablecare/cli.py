"""Command-line interface: ``python -m tablecare <job> --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablecare.audit import queries as audit
from tablecare.backup import queries as backup
from tablecare.backup.runs import FAILED, FULL, BACKUP_KINDS
from tablecare.errors import TablecareError, VerificationError
from tablecare.etl import queries as etl
from tablecare.plans.audit import run_audit, run_audit_delivery
from tablecare.plans.backup_cycle import run_backup, run_restore, run_verification
from tablecare.plans.backup_reporting import run_backup_reporting
from tablecare.plans.etl import run_etl
from tablecare.plans.maintenance import run_comparison, run_rollback, run_rotation
from tablecare.plans.provisioning import run_role_provisioning
from tablecare.plans.recovery import run_recovery, run_recovery_drill
from tablecare.plans.security import run_security
from tablecare.plans.tuning import run_tuning
from tablecare.plans.upgrade import run_upgrade, run_upgrade_rehearsal
from tablecare.plans.versioning import run_schema_versioning
from tablecare.security import queries as security
from tablecare.security.encryption import Secret
from tablecare.session import build_session
from tablecare.sources.stored import StoredTable
from tablecare.streaming import queries as streaming
from tablecare.tuning import queries as tuning
from tablecare.tuning.profiles import RANKINGS
from tablecare.versioning import queries as versioning
from tablecare.versioning.upgrades import UNDONE

JOBS = {
    "etl": run_etl,
    "tuning": run_tuning,
    "security": run_security,
    "provision-roles": run_role_provisioning,
    "audit": run_audit,
    "audit-delivery": run_audit_delivery,
    "schema-versioning": run_schema_versioning,
    "upgrade": run_upgrade,
    "rehearse-upgrade": run_upgrade_rehearsal,
    "backup-reporting": run_backup_reporting,
    "backup": run_backup,
    "restore": run_restore,
    "verify": run_verification,
    "recover": run_recovery,
    "rehearse-recovery": run_recovery_drill,
    "compare": run_comparison,
    "roll-back": run_rollback,
    "rotate-secret": run_rotation,
}

STEPS = {
    name: step
    for module in (etl, tuning, security, audit, versioning, backup, streaming)
    for name, step in vars(module).items()
    if inspect.isfunction(step)
    and step.__module__ == module.__name__
    and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 50

# Maps each command to (predicate, error message). The command fails if any report row matches the predicate.
_FAILURE_CHECKS = {
    "backup": ("NOT verified", "not every table was backed up soundly"),
    "export_tables": (f"status = '{FAILED}'", "not every table was backed up"),
    "verify": ("NOT verified", "the backup differs from the tables"),
    "rehearse-recovery": (
        "NOT verified",
        "the recovered tables differ from the live ones",
    ),
    "upgrade": (
        f"outcome = '{UNDONE}'",
        "a migration was undone, because values do not fit their new type",
    ),
}


def _read_secret(path: str) -> Secret:
    """Read a passphrase from a file, since command-line arguments are exposed in process lists and logs."""
    try:
        return Secret.from_passphrase(
            Path(path).read_text(encoding="utf-8").rstrip("\r\n")
        )
    except OSError as error:
        raise argparse.ArgumentTypeError(error.strerror) from error


# Job and step parameters that can be set from the command line.
_OPTIONS = {
    "refresh": (
        "--refresh",
        {"action": "store_true", "help": "rebuild complete tables too"},
    ),
    "secret": (
        "--passphrase-file",
        {"type": _read_secret, "metavar": "FILE", "help": "holds the passphrase"},
    ),
    "secrets": (
        "--passphrase-files",
        {"type": _read_secret, "nargs": "+", "metavar": "FILE", "help": "oldest first"},
    ),
    "keep_plain": (
        "--plain",
        {"action": argparse.BooleanOptionalAction, "help": "keep the readable column"},
    ),
    "hidden": (
        "--hide",
        {
            "nargs": "*",
            "metavar": "COLUMN",
            "help": "columns whose values must not show",
        },
    ),
    "export_name": ("--name", {"help": "the export's name, such as its date"}),
    "kind": (
        "--kind",
        {"choices": BACKUP_KINDS, "help": f"the kind of export, {FULL} by default"},
    ),
    "backup_dir": (
        "--backups",
        {"metavar": "FOLDER", "help": "the folder that the backup job wrote"},
    ),
    "earlier_dir": (
        "--earlier",
        {"metavar": "FOLDER", "help": "the folder with the earlier tables"},
    ),
    "since": (
        "--since",
        {"type": datetime.fromisoformat, "metavar": "TIME", "help": "in UTC"},
    ),
    "tables": (
        "--tables",
        {"nargs": "*", "metavar": "TABLE", "help": "the tables to work on"},
    ),
    "grantees": (
        "--grantees",
        {"nargs": "+", "metavar": "NAME", "help": "the roles or users to list"},
    ),
    "roles": (
        "--roles",
        {"nargs": "+", "metavar": "ROLE", "help": "the roles to set up"},
    ),
    "rank_by": (
        "--rank-by",
        {"choices": RANKINGS, "help": "what to rank the tables by"},
    ),
    "days": ("--days", {"type": int, "help": "how long backups are kept"}),
    "version": (
        "--to-version",
        {"type": int, "help": "the version to bring the tables to"},
    ),
    "from_seq": (
        "--from-seq",
        {"type": int, "help": "the first change that the export may lack"},
    ),
    "backup_at": (
        "--backup-at",
        {"type": datetime.fromisoformat, "metavar": "TIME", "help": "in UTC"},
    ),
    "customer_id": ("--customer", {"type": int, "help": "the customer to look up"}),
    "before": (
        "--before",
        {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "load only earlier months",
        },
    ),
    "upgraded_at": (
        "--upgraded-at",
        {"type": datetime.fromisoformat, "metavar": "TIME", "help": "in UTC"},
    ),
    "every": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '1 minute' or the like",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job or step. Return 1 if it raises a ``TablecareError`` or its report contains a failure."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablecare").setLevel(logging.INFO)
    try:
        _run(build_session(options.pop("master")), name, **options)
    except TablecareError as error:
        print(f"tablecare {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _run(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None,
    result_dir: str | None,
    **options: Any,
) -> None:
    """Run a command, passing ``output_dir`` if it writes tables. Job reports and other results are written there too.

    The first rows of a job report are always printed. Step results may contain personal data, so they are printed
    only when they are not persisted.
    """
    command = {**JOBS, **STEPS}[name]
    writes_tables = "output_dir" in inspect.signature(command).parameters
    if writes_tables:
        options["output_dir"] = output_dir
    if name in JOBS and not result_dir:
        # Without an output directory, write the report to the backup directory or next to the table being modified.
        base_dir = (
            output_dir
            or options.get("backup_dir")
            or posixpath.dirname(input_dir.rstrip("/"))
        )
        result_dir = posixpath.join(base_dir, f"{name.replace('-', '_')}_report")
    elif output_dir and not writes_tables and not result_dir:
        result_dir = posixpath.join(output_dir, name)

    result = command(spark, input_dir, **options)
    if result_dir:
        result = StoredTable(spark, result_dir).replace(result)
    if name in JOBS or not (output_dir or result_dir):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    if result_dir:
        print(f"All rows are in {result_dir}")
    if (
        name in _FAILURE_CHECKS
        and not result.filter(_FAILURE_CHECKS[name][0]).isEmpty()
    ):
        raise VerificationError(_FAILURE_CHECKS[name][1])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablecare", description="Whole jobs come first, then their single steps."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in {**JOBS, **STEPS}.items():
        description = inspect.getdoc(command)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description),
            command,
            name in JOBS,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame], is_job: bool
) -> None:
    """Add the CLI options that match the command's signature. Omitted options use the command's defaults."""
    # Skip the first two parameters, which are always the Spark session and the input directory.
    parameters = dict(list(inspect.signature(command).parameters.items())[2:])
    needs_output = is_job and "output_dir" in parameters
    parser.add_argument(
        "--input", dest="input_dir", required=True, help="the folder to read"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required=needs_output,
        help="the folder to write tables to",
    )
    parser.add_argument(
        "--result", dest="result_dir", help="a table to store the returned rows in"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            flag, kwargs = _OPTIONS[name]
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                dest=name,
                required=is_required,
                default=argparse.SUPPRESS,
                **kwargs,
            )

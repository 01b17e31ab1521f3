"""Shared CLI options and the context that resolves them to zones, databases and streams."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.zone import FormattedZone
from rentatlas.models.dataset import LAST_TRAINING_YEAR, build_dataset
from rentatlas.models.split import DEFAULT_SEED
from rentatlas.plans.all_zones import JOBS
from rentatlas.sources.landing import LandingFiles, LandingTables
from rentatlas.star.zone import StarZone
from rentatlas.storage.compaction import DEFAULT_FILE_BYTES
from rentatlas.storage.database import CREDENTIAL_ENV_VARS, Database
from rentatlas.storage.scratch import materialize


def _parse_year_month(text: str) -> tuple[int, int]:
    year, month = map(int, text.split("-"))
    return year, month


OPTIONS = {
    "--landing": {"required": True, "help": "root of the landing zone"},
    "--tables": {
        "action": "store_true",
        "help": "the landing zone holds one Parquet table per input",
    },
    "--csv-option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as multiLine=true",
    },
    "--delivery": {
        "required": True,
        "help": "folder with just the newly delivered files",
    },
    "--load-no": {
        "required": True,
        "type": int,
        "help": "number of the delivery; a retry under it changes nothing",
    },
    "--formatted": {"required": True, "help": "output of the format job"},
    "--star": {"required": True, "help": "output of the kpis job"},
    "--models": {"required": True, "help": "output of the models job"},
    "--model": {"required": True, "help": "folder of one saved model"},
    "--save-to": {"required": True, "help": "folder in which to save the fitted model"},
    "--registry": {
        "required": True,
        "help": "folder of the served model's versions and log",
    },
    "--output": {"required": True, "help": "where to write"},
    "--overwrite": {"action": "store_true", "help": "replace tables that exist"},
    "--run-name": {
        "help": "resume the run of this name, or start it (default: the current time)"
    },
    "--stop-after": {"choices": JOBS, "help": "leave the later jobs for another start"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the split and the trees",
    },
    "--last-training-year": {
        "type": int,
        "default": LAST_TRAINING_YEAR,
        "help": "later rows are only tested on",
    },
    "--through": {
        "required": True,
        "type": _parse_year_month,
        "metavar": "YYYY-MM",
        "help": "last complete month",
    },
    "--training-months": {
        "type": int,
        "help": "train on only so many of the latest months (default: all history)",
    },
    "--file-bytes": {
        "type": int,
        "default": DEFAULT_FILE_BYTES,
        "help": "size that merged files should have",
    },
    "--max-files": {
        "type": int,
        "help": "most files of a feed in one batch (default: all that are waiting)",
    },
    "--url": {
        "required": True,
        "help": f"JDBC URL; log in with {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    },
    "--property": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "extra JDBC property",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
}


@dataclass(frozen=True)
class CommandContext:
    """Context for one command invocation. Each property requires the command to declare the matching option."""

    spark: SparkSession
    args: Namespace

    @property
    def landing(self) -> LandingFiles | LandingTables:
        if getattr(self.args, "tables", False):
            return LandingTables(self.spark, self.args.landing)
        return LandingFiles(self.spark, self.args.landing, self.csv_options)

    @property
    def csv_options(self) -> dict[str, str]:
        return dict(pair.split("=", 1) for pair in self.args.csv_option)

    @property
    def listing_stream(self) -> DataFrame:
        return self.landing.listing_stream(**self._batch_limit)

    @property
    def incident_stream(self) -> DataFrame:
        return self.landing.incident_stream(**self._batch_limit)

    @property
    def _batch_limit(self) -> dict[str, int]:
        return (
            {"maxFilesPerTrigger": self.args.max_files} if self.args.max_files else {}
        )

    @property
    def formatter(self) -> ListingFormatter:
        """A listing formatter built from the lookups and incident reports in ``--landing``."""
        return ListingFormatter.of(self.landing)

    @property
    def formatted(self) -> FormattedZone:
        return FormattedZone(self.spark, self.args.formatted)

    @property
    def dataset(self) -> DataFrame:
        """The modelling dataset built from ``--formatted``, materialized for reuse across actions."""
        return materialize(build_dataset(self.formatted), "dataset")

    @property
    def star(self) -> StarZone:
        return StarZone(self.spark, self.args.star)

    @property
    def database(self) -> Database:
        """The JDBC database configured by ``--url`` and ``--property``."""
        return Database.at(
            self.spark,
            self.args.url,
            dict(pair.split("=", 1) for pair in self.args.property),
        )


class Command(NamedTuple):
    """A CLI command: its help text, space-separated option names and handler function."""

    purpose: str
    options: str
    run: Callable[[CommandContext], DataFrame | None]

    @classmethod
    def of(
        cls, handler: Callable[[CommandContext], DataFrame | None], options: str
    ) -> "Command":
        """Create a command that uses the handler's docstring as its help text."""
        return cls(handler.__doc__, options, handler)

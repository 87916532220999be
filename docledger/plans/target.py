"""Deployment configuration for the job: input and output locations, and processing settings."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from docledger.decoders import TEXT_DECODERS, Decoder
from docledger.operators.ingest import SUPPORTED_EXTENSIONS
from docledger.operators.model_extraction import Model
from docledger.schema import DEFAULT_TOLERANCE
from docledger.sources.vocabulary import Vocabulary

DEFAULT_TARGET = "dev"


@dataclass(frozen=True)
class Target:
    """A deployment environment. Targets with different databases and storage paths are isolated."""

    source_path: str
    database: str
    storage_path: str

    @classmethod
    def from_config(cls, config: Mapping, name: str = DEFAULT_TARGET) -> "Target":
        """Load the target ``name`` from the ``targets`` section of ``config``."""
        targets = config.get("targets", {})
        if name not in targets:
            raise ValueError(
                f"unknown target {name!r}; the configuration has {sorted(targets)}"
            )
        return cls(**targets[name])


@dataclass(frozen=True)
class Settings:
    """Document processing settings. Changes apply to new rows; existing rows require a refresh.

    Attributes:
        vocabulary: The labels, titles and currency names to match during extraction.
        tolerance: Maximum allowed difference between a stated and a recomputed amount.
        strict: Fail on a value that cannot be cast, instead of storing null.
        deduplicate_content: Ingest identical file content only once, under the first path seen.
            Changing this requires a refresh of ``bronze_documents``.
        extensions: Lowercase file extensions to ingest.
        decoders: The decoder for each file extension.
        scan_decoder: Fallback decoder for files in which ``decoders`` find no text.
        model: Extraction model to use instead of the vocabulary's rules.
        files_per_batch: Maximum number of files ingested between checkpoints.
        bytes_per_batch: Maximum number of bytes a downstream stage reads between checkpoints.
        kept_versions: Number of gold table versions a long-running job retains of those it wrote.
        queue_seconds: Maximum time to wait for another run to release the lease.
        claim_expiry_seconds: Time after which a killed run's lease stops blocking other runs.
    """

    vocabulary: Vocabulary = field(default_factory=Vocabulary.plain_english)
    tolerance: Decimal = DEFAULT_TOLERANCE
    strict: bool = False
    deduplicate_content: bool = False
    extensions: Sequence[str] = SUPPORTED_EXTENSIONS
    decoders: Mapping[str, Decoder] = field(default_factory=lambda: TEXT_DECODERS)
    scan_decoder: Decoder | None = None
    model: Model | None = None
    files_per_batch: int = 200_000
    bytes_per_batch: int = 500 << 30
    kept_versions: int = 3
    queue_seconds: float = 6 * 3600
    claim_expiry_seconds: float = 300


def read_config(path: str) -> dict:
    """Load a TOML configuration, parsing floats as ``Decimal`` to preserve precision."""
    with open(path, "rb") as file:
        return tomllib.load(file, parse_float=Decimal)

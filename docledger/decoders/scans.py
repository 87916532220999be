"""Decoders for files with no readable text layer: images, scanned PDFs and legacy Office files."""

import subprocess
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class CommandDecoder:
    """Decode each file with an external command installed on the executors, such as an OCR engine.

    The command reads the file from stdin and writes UTF-8 text to stdout, with a form feed after
    each page. If it fails or exceeds ``timeout_seconds``, only the current file fails.
    """

    command: Sequence[str]
    timeout_seconds: float = 300

    def __call__(self, content: bytes) -> list[list[str]]:
        result = subprocess.run(
            self.command,
            input=content,
            capture_output=True,
            timeout=self.timeout_seconds,
            check=True,
        )
        text = result.stdout.decode("utf-8", "replace").rstrip("\n").removesuffix("\f")
        return [page.splitlines() for page in text.split("\f")]


def needs_recognition(content: bytes) -> list[list[str]]:
    """Placeholder decoder that always raises, so the error row reports that OCR is missing."""
    raise ValueError("needs a decoder that recognises characters")

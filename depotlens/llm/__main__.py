"""CLI entry point: ``python -m depotlens.llm JOB --source CORPUS [--save-to FOLDER]``."""

from depotlens.cli import main
from depotlens.llm import queries

main(offered={name: getattr(queries, name) for name in queries.__all__})

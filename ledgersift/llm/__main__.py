"""The command line: ``python -m ledgersift.llm JOB DATA_DIR OUTPUT_DIR``."""

from ledgersift.cli import main
from ledgersift.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="ledgersift.llm")

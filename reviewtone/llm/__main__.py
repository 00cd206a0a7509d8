"""Run a corpus job from the command line: ``python -m reviewtone.llm JOB DATA_DIR``."""

from reviewtone.__main__ import main
from reviewtone.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

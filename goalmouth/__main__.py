"""Entry point for ``python -m goalmouth`` and ``spark-submit goalmouth/__main__.py``."""

import sys

from goalmouth.cli import main

if __name__ == "__main__":
    sys.exit(main())

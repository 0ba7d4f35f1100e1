"""`python -m tidebook.llm`, or this file given to spark-submit."""

import sys

from tidebook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

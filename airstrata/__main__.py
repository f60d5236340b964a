import sys

from airstrata.cli import main

sys.exit(main())

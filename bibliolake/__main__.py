import sys

from bibliolake.cli import main

sys.exit(main())

import sys

from forgelake.cli import main

sys.exit(main())

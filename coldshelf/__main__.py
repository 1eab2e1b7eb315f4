import sys

from coldshelf.cli import main

sys.exit(main())

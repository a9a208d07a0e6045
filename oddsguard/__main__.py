import sys

from oddsguard.cli import main

if __name__ == "__main__":
    sys.exit(main())

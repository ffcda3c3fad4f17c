import sys

from lapledger.cli import main

sys.exit(main())

import sys

from tallyvault.cli import main

sys.exit(main())

import sys

from leaselake.cli import main

sys.exit(main())

import sys

from lodgemart.cli import main

sys.exit(main())

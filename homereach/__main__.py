import sys

from homereach.cli import main

sys.exit(main())

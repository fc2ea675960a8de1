import sys

from shopflow.launcher import main

sys.exit(main())

from seismart.cli import main

raise SystemExit(main())

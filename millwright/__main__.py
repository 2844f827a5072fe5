from millwright.cli import main

raise SystemExit(main())

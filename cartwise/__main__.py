from cartwise.cli import main

raise SystemExit(main())

from fairline.cli import main

raise SystemExit(main())

from nestweave.cli import main

main()

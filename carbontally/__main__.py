from carbontally.cli import main

main()

from depotlens.cli import main

main()

from aislerank.cli import main

main()

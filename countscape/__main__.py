from countscape.cli import main

main()

from fitloom.cli import main

main()

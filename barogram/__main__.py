from barogram.cli import main

main()

from remitwatch.cli import main

main()

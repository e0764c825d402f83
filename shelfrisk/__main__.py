from shelfrisk.cli import main

main()

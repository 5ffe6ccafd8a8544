from mienframe.cli import main

main()

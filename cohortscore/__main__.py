from cohortscore.cli import main

main()

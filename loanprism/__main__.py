from loanprism.cli import main

main()

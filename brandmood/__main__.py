from brandmood.cli import main

main()

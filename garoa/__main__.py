from garoa.cli import main

main()
